-- Every dealer's sales, service and satisfaction, ranked within its country.
WITH sold AS (
    SELECT dealer_id, sum(CAST(sale_price_usd AS DECIMAL(18, 2))) AS revenue, sum(units) AS units
    FROM fact_vehicle_sales
    WHERE dealer_id <> 99999 AND sale_price_usd > 0
    GROUP BY dealer_id
),
serviced AS (
    SELECT dealer_id, count(*) AS order_rows, sum(CAST(total_usd AS DECIMAL(18, 2))) AS total,
           avg(csi_score) FILTER (csi_score BETWEEN 1 AND 5) AS csi_avg
    FROM fact_service_orders
    GROUP BY dealer_id
)
SELECT dealer_id, country,
       CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue_usd,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       coalesce(order_rows, 0) AS order_count,
       CAST(coalesce(total, 0) AS DOUBLE) AS service_total_usd,
       csi_avg,
       CAST(rank() OVER (PARTITION BY country ORDER BY coalesce(revenue, 0) DESC) AS INT)
           AS country_rank
FROM (SELECT DISTINCT dealer_id, country FROM dim_dealership)
LEFT JOIN sold USING (dealer_id)
LEFT JOIN serviced USING (dealer_id)
