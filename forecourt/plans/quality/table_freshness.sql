-- The latest business date of each dated table, and its age on the reporting date.
WITH latest (table_name, date_column, latest_date) AS (
    SELECT 'fact_vehicle_sales', 'sale_date', max(sale_date) FROM fact_vehicle_sales
    UNION ALL
    SELECT 'fact_service_orders', 'order_date', max(order_date) FROM fact_service_orders
    UNION ALL
    SELECT 'fact_parts_inventory', 'snapshot_date', max(snapshot_date) FROM fact_parts_inventory
    UNION ALL
    SELECT 'vbak', 'erdat', max(erdat) FROM vbak
)
SELECT *, CAST(DATE '2026-07-01' - latest_date AS INT) AS age_days,
       latest_date IS NOT NULL AS has_data
FROM latest
