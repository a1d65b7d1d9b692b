-- Means and population stability index of four features, before and since 2025.
WITH features (feature_name, edges) AS (
    VALUES ('labor_hours', [1, 2, 3, 4, 6, 8]),
           ('parts_cost_usd', [50, 100, 200, 400, 800]),
           ('total_usd', [50, 100, 200, 400, 800]),
           ('service_type', NULL)
),
cells AS (
    SELECT order_date < DATE '2025-01-01' AS is_old, service_type,
           unnest(['labor_hours', 'parts_cost_usd', 'total_usd', 'service_type']) AS feature_name,
           unnest([labor_hours, parts_cost_usd, total_usd, NULL]) AS number
    FROM fact_service_orders
),
totals AS (
    SELECT feature_name,
           count(*) FILTER (is_old) AS baseline_rows,
           count(*) FILTER (NOT is_old) AS current_rows,
           avg(number) FILTER (is_old) AS baseline_mean,
           avg(number) FILTER (NOT is_old) AS current_mean
    FROM features LEFT JOIN cells USING (feature_name)
    GROUP BY feature_name
),
buckets AS (
    SELECT feature_name,
           CASE WHEN edges IS NULL THEN service_type
                WHEN number IS NOT NULL THEN CAST(len([e FOR e IN edges IF e <= number]) AS VARCHAR)
           END AS bucket,
           greatest(count(*) FILTER (is_old) / baseline_rows, 0.0001) AS b,
           greatest(count(*) FILTER (NOT is_old) / current_rows, 0.0001) AS c
    FROM cells JOIN features USING (feature_name) JOIN totals USING (feature_name)
    WHERE baseline_rows > 0 AND current_rows > 0
    GROUP BY feature_name, bucket, baseline_rows, current_rows
)
SELECT totals.*, current_mean - baseline_mean AS mean_shift, psi
FROM totals
LEFT JOIN (
    SELECT feature_name, sum((c - b) * ln(c / b)) AS psi FROM buckets GROUP BY feature_name
) USING (feature_name)
