-- The standard sales measures at every grain of country, brand and month.
WITH sales AS (
    SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month
    FROM fact_vehicle_sales
    JOIN (SELECT DISTINCT dealer_id, country FROM dim_dealership) USING (dealer_id)
    WHERE dealer_id <> 99999 AND sale_price_usd > 0
),
cells AS (
    SELECT concat_ws('+', if(grouping(country) = 0, 'country', NULL),
                          if(grouping(oem_brand) = 0, 'oem_brand', NULL),
                          if(grouping(sale_month) = 0, 'sale_month', NULL)) AS grain,
           country, oem_brand, sale_month,
           sum(CAST(round(sale_price_usd * 100) AS HUGEINT)) AS cents,
           sum(CAST(round(vehicle_cost_usd * 100) AS HUGEINT)) AS costs,
           CAST(sum(units) AS BIGINT) AS units_sold,
           avg(CAST(finance_attached AS INT)) AS finance_rate,
           avg(days_to_deliver) AS avg_days_to_deliver,
           count(DISTINCT dealer_id) AS active_dealers
    FROM sales
    GROUP BY CUBE (country, oem_brand, sale_month)
    HAVING count(*) > 0
)
SELECT coalesce(nullif(grain, ''), 'total') AS grain, country, oem_brand, sale_month,
       cents / 100 AS revenue_usd, units_sold,
       CAST(sign(cents - costs) * sign(cents)
            * ((20000 * abs(cents - costs) + abs(cents)) // nullif(2 * abs(cents), 0))
            AS DOUBLE) / 100 AS gross_margin_pct,
       finance_rate, avg_days_to_deliver, active_dealers
FROM cells
