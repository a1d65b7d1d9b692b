-- Rows, changed cells, nulls and different values of each repaired column.
WITH labels (table_name, column_name, spelling) AS (
    SELECT 'fact_vehicle_sales', 'oem_brand', oem_brand FROM fact_vehicle_sales
    UNION ALL
    SELECT 'fact_vehicle_sales', 'segment', segment FROM fact_vehicle_sales
    UNION ALL
    SELECT 'fact_service_orders', 'service_type', service_type FROM fact_service_orders
    UNION ALL
    SELECT 'fact_parts_inventory', 'part_category', part_category FROM fact_parts_inventory
),
used (table_name, column_name, mandt, number) AS (
    SELECT 'vbak', 'kunnr', mandt, kunnr FROM vbak
    UNION ALL
    SELECT 'vbap', 'matnr', mandt, matnr FROM vbap
),
existing (column_name, mandt, number) AS (
    SELECT 'kunnr', mandt, kunnr FROM kna1 UNION ALL SELECT 'matnr', mandt, matnr FROM mara
),
regions AS (
    SELECT country, min(region) AS only_region FROM dim_dealership
    WHERE region <> '' GROUP BY country HAVING count(DISTINCT region) = 1
),
cells (table_name, column_name, was, becomes) AS (
    SELECT table_name, column_name, spelling, first_value(spelling) OVER (
        PARTITION BY table_name, column_name, nfc_normalize(lower(trim(spelling, ' ')))
        ORDER BY uses DESC, spelling DESC
    )
    FROM (SELECT *, count(*) OVER (PARTITION BY table_name, column_name, spelling) AS uses FROM labels)
    UNION ALL
    SELECT table_name, column_name, number, coalesce((
        SELECT min(e.number) FROM existing e
        WHERE e.column_name = u.column_name AND e.mandt = u.mandt
          AND trim(e.number, ' ') <> '' AND trim(u.number, ' ') <> ''
          AND ltrim(trim(e.number, ' '), '0') = ltrim(trim(u.number, ' '), '0')
        HAVING count(*) = 1
    ), number)
    FROM used u
    UNION ALL
    SELECT 'dim_dealership', 'region', region, coalesce(region, only_region)
    FROM dim_dealership LEFT JOIN regions USING (country)
    UNION ALL
    SELECT 'dim_dealership', unnest(['latitude', 'longitude']),
           CAST(unnest([latitude, longitude]) + 0 AS VARCHAR) AS degrees,
           CASE WHEN latitude = 0 AND longitude = 0 THEN NULL ELSE degrees END
    FROM dim_dealership
    UNION ALL
    SELECT 'fact_service_orders', 'csi_score', CAST(csi_score AS VARCHAR) AS score,
           CASE WHEN csi_score BETWEEN 1 AND 5 THEN score END
    FROM fact_service_orders
),
repaired (table_name, column_name) AS (
    VALUES ('dim_dealership', 'region'), ('dim_dealership', 'latitude'),
           ('dim_dealership', 'longitude'), ('fact_vehicle_sales', 'oem_brand'),
           ('fact_vehicle_sales', 'segment'), ('fact_service_orders', 'service_type'),
           ('fact_service_orders', 'csi_score'), ('fact_parts_inventory', 'part_category'),
           ('vbak', 'kunnr'), ('vbap', 'matnr')
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       count(*) FILTER (was IS DISTINCT FROM becomes) AS changed_count,
       count(cells.table_name) - count(becomes) AS null_count,
       count(DISTINCT becomes) AS distinct_count
FROM repaired LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
