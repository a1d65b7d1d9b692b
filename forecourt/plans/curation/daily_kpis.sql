-- Sales and service indicators per day, country and region. Amounts are in cents until the end.
WITH sold AS (
    SELECT sale_date AS kpi_date, country, region, sum(units) AS units,
           sum(CAST(round(sale_price_usd * 100) AS HUGEINT)) AS cents,
           sum(CAST(round(vehicle_cost_usd * 100) AS HUGEINT)) AS costs
    FROM fact_vehicle_sales
    JOIN (SELECT DISTINCT dealer_id, country, region FROM dim_dealership) USING (dealer_id)
    WHERE dealer_id <> 99999
    GROUP BY ALL
),
compared AS (
    SELECT s.*, if(s.cents <> 0, e.cents, NULL) AS earlier
    FROM sold s
    LEFT JOIN sold e ON e.country = s.country AND e.region IS NOT DISTINCT FROM s.region
                    AND e.kpi_date = CAST(s.kpi_date - INTERVAL 1 YEAR AS DATE)
),
serviced AS (
    SELECT order_date AS kpi_date, country, region,
           sum(CAST(round(labor_cost_usd * 100) AS HUGEINT)) AS labor,
           sum(CAST(round(parts_cost_usd * 100) AS HUGEINT)) AS parts,
           sum(csi_score) AS points, count(csi_score) AS scores
    FROM fact_service_orders
    JOIN (SELECT DISTINCT dealer_id, country, region FROM dim_dealership) USING (dealer_id)
    GROUP BY ALL
)
SELECT kpi_date, country, region,
       coalesce(cents, 0) / 100 AS vehicle_revenue_usd,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CAST(sign(cents - costs) * sign(cents)
            * ((20000 * abs(cents - costs) + abs(cents)) // nullif(2 * abs(cents), 0))
            AS DOUBLE) / 100 AS gross_margin_pct,
       coalesce(labor, 0) / 100 AS service_revenue_usd,
       coalesce(parts, 0) / 100 AS parts_revenue_usd,
       CAST(sign(points) * sign(scores)
            * ((200 * abs(points) + abs(scores)) // nullif(2 * abs(scores), 0))
            AS DOUBLE) / 100 AS csi_avg,
       CAST(sign(cents - earlier) * sign(earlier)
            * ((20000 * abs(cents - earlier) + abs(earlier)) // nullif(2 * abs(earlier), 0))
            AS DOUBLE) / 100 AS yoy_growth_pct
FROM compared FULL JOIN serviced USING (kpi_date, country, region)
