-- Features and label of each clean order, with the service type as indicator values.
WITH clean AS (
    SELECT * FROM fact_service_orders
    WHERE csi_score BETWEEN 1 AND 5
      AND round(total_usd * 100) = round(parts_cost_usd * 100) + round(labor_cost_usd * 100)
),
with_levels AS (
    SELECT *, (
        SELECT coalesce(list_sort(list_distinct(list(service_type))), []) FROM clean
    ) AS levels
    FROM clean
)
SELECT service_order_id, labor_hours, parts_cost_usd, dealer_id,
       CAST(dayofweek(order_date) + 1 AS INT) AS day_of_week,
       [if(entry = service_type, 1, 0) FOR entry IN levels[2:]] AS type_indicators,
       total_usd
FROM with_levels
