-- Units of valid sales per month and segment.
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, segment,
       CAST(sum(units) AS BIGINT) AS units_sold
FROM fact_vehicle_sales
WHERE dealer_id <> 99999 AND sale_price_usd > 0
GROUP BY ALL
ORDER BY sale_month
