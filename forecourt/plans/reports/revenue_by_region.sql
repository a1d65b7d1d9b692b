-- Revenue per dealer region, at any price.
SELECT region, CAST(sum(CAST(sale_price_usd AS DECIMAL(18, 2))) AS DOUBLE) AS revenue_usd
FROM fact_vehicle_sales
JOIN (SELECT DISTINCT dealer_id, region FROM dim_dealership) USING (dealer_id)
WHERE dealer_id <> 99999
GROUP BY region
