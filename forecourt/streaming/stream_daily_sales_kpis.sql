-- Revenue, units and margin per day, country and region, once all sales have arrived.
WITH sold AS (
    SELECT sale_date AS kpi_date, country, region, sum(units) AS units,
           sum(CAST(round(sale_price_usd * 100) AS HUGEINT)) AS cents,
           sum(CAST(round(vehicle_cost_usd * 100) AS HUGEINT)) AS costs
    FROM fact_vehicle_sales
    JOIN (SELECT DISTINCT dealer_id, country, region FROM dim_dealership) USING (dealer_id)
    WHERE dealer_id <> 99999
    GROUP BY ALL
)
SELECT kpi_date, country, region,
       coalesce(cents, 0) / 100 AS vehicle_revenue_usd,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CAST(sign(cents - costs) * sign(cents)
            * ((20000 * abs(cents - costs) + abs(cents)) // nullif(2 * abs(cents), 0))
            AS DOUBLE) / 100 AS gross_margin_pct
FROM sold
