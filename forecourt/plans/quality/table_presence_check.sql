-- Row counts against their bands, for a source that has no daily KPIs yet.
WITH counted (table_name, row_count, low, high) AS (
    VALUES ('dim_dealership', (SELECT count(*) FROM dim_dealership), 50, 400),
           ('fact_vehicle_sales', (SELECT count(*) FROM fact_vehicle_sales), 140000, 160000),
           ('fact_service_orders', (SELECT count(*) FROM fact_service_orders), 115000, 125000),
           ('fact_parts_inventory', (SELECT count(*) FROM fact_parts_inventory), 75000, 85000),
           ('fact_daily_kpis', NULL, 1000, 20000),
           ('vbak', (SELECT count(*) FROM vbak), 19000, 21000),
           ('vbap', (SELECT count(*) FROM vbap), 58000, 62000),
           ('mara', (SELECT count(*) FROM mara), 1900, 2100),
           ('kna1', (SELECT count(*) FROM kna1), 4900, 5100)
)
SELECT table_name, row_count IS NOT NULL AS is_present, row_count,
       CAST(low AS BIGINT) AS min_rows, CAST(high AS BIGINT) AS max_rows,
       (row_count BETWEEN low AND high) IS TRUE AS passed
FROM counted
