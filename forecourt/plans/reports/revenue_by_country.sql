-- Units and revenue of valid sales per country. This text runs on Spark as well as on DuckDB.
WITH countries AS (
    SELECT country, sum(units) AS units, sum(CAST(sale_price_usd AS DECIMAL(18, 2))) AS revenue
    FROM fact_vehicle_sales
    JOIN (SELECT DISTINCT dealer_id, country FROM dim_dealership) USING (dealer_id)
    WHERE dealer_id <> 99999 AND sale_price_usd > 0
    GROUP BY country
)
SELECT country,
       CAST(units AS BIGINT) AS units_sold,
       CAST(revenue AS DOUBLE) AS revenue_usd,
       CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INT) AS revenue_rank
FROM countries
ORDER BY revenue_rank
