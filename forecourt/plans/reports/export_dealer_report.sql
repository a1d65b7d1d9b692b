-- Units and revenue of valid sales per known dealer and year.
SELECT dealer_id, CAST(year(sale_date) AS INT) AS sale_year, dealer_name, country, region,
       CAST(sum(units) AS BIGINT) AS units_sold,
       CAST(sum(CAST(sale_price_usd AS DECIMAL(18, 2))) AS DOUBLE) AS revenue_usd
FROM fact_vehicle_sales
JOIN (SELECT DISTINCT dealer_id, dealer_name, country, region FROM dim_dealership) USING (dealer_id)
WHERE dealer_id <> 99999 AND sale_price_usd > 0
GROUP BY ALL
