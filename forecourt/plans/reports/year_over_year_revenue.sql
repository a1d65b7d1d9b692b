-- Monthly revenue per country beside that of twelve reported months earlier.
WITH months AS (
    SELECT country, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
           sum(CAST(round(sale_price_usd * 100) AS HUGEINT)) AS cents
    FROM fact_vehicle_sales
    JOIN (SELECT DISTINCT dealer_id, country FROM dim_dealership) USING (dealer_id)
    WHERE dealer_id <> 99999 AND sale_price_usd > 0
    GROUP BY ALL
)
SELECT country, sale_month, cents / 100 AS revenue_usd,
       lag(cents, 12) OVER (PARTITION BY country ORDER BY sale_month) / 100 AS previous_revenue_usd
FROM months
