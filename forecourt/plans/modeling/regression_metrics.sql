-- RMSE and R² of the flat-rate estimate, overall and per service type.
WITH errors AS (
    SELECT service_type, total_usd, (total_usd - parts_cost_usd - 45 * labor_hours) ** 2 AS squared
    FROM fact_service_orders
    WHERE squared IS NOT NULL
)
SELECT if(grouping(service_type) = 1, 'all', 'type') AS scope, service_type,
       count(*) AS row_count, sqrt(avg(squared)) AS rmse,
       CASE WHEN count(DISTINCT total_usd) > 1 THEN 1 - avg(squared) / var_pop(total_usd) END AS r2
FROM errors
GROUP BY ROLLUP (service_type)
HAVING count(*) > 0
