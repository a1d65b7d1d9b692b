-- The different sales per day and verdict, once all have arrived.
WITH classified AS (
    SELECT sale_date, sale_price_usd,
           CASE WHEN dealer_id IS NULL OR dealer_id = 99999
                  OR dealer_id NOT IN (SELECT dealer_id FROM dim_dealership) THEN 'no_dealer'
                WHEN sale_price_usd > 0 THEN 'accepted'
                ELSE 'bad_price' END AS verdict
    FROM (SELECT DISTINCT * FROM fact_vehicle_sales)
)
SELECT sale_date, verdict, count(*) AS row_count,
       CAST(coalesce(sum(CAST(sale_price_usd AS DECIMAL(18, 2))), 0) AS DOUBLE) AS amount_usd
FROM classified
GROUP BY ALL
