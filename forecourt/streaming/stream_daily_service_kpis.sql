-- Service indicators per day, country and region, once all orders have arrived.
WITH serviced AS (
    SELECT order_date AS kpi_date, country, region,
           sum(CAST(round(labor_cost_usd * 100) AS HUGEINT)) AS labor,
           sum(CAST(round(parts_cost_usd * 100) AS HUGEINT)) AS parts,
           sum(csi_score) AS points, count(csi_score) AS scores, count(*) AS order_count,
           count(*) FILTER (csi_score NOT BETWEEN 1 AND 5) AS bad_scores,
           count(*) FILTER (
               round(total_usd * 100) <> round(parts_cost_usd * 100) + round(labor_cost_usd * 100)
           ) AS total_mismatches
    FROM fact_service_orders
    JOIN (SELECT DISTINCT dealer_id, country, region FROM dim_dealership) USING (dealer_id)
    GROUP BY ALL
)
SELECT kpi_date, country, region, order_count,
       coalesce(labor, 0) / 100 AS service_revenue_usd,
       coalesce(parts, 0) / 100 AS parts_revenue_usd,
       CAST(sign(points) * sign(scores)
            * ((200 * abs(points) + abs(scores)) // nullif(2 * abs(scores), 0))
            AS DOUBLE) / 100 AS csi_avg,
       bad_scores, total_mismatches
FROM serviced
