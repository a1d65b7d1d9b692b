-- Labels that differ from a more common one only in case, padding or Unicode form.
WITH cells (table_name, column_name, spelling) AS (
    SELECT 'fact_vehicle_sales', 'oem_brand', oem_brand FROM fact_vehicle_sales
    UNION ALL
    SELECT 'fact_vehicle_sales', 'segment', segment FROM fact_vehicle_sales
    UNION ALL
    SELECT 'fact_service_orders', 'service_type', service_type FROM fact_service_orders
    UNION ALL
    SELECT 'fact_parts_inventory', 'part_category', part_category FROM fact_parts_inventory
),
spellings AS (SELECT *, count(*) AS row_count FROM cells WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT *, first_value(spelling) OVER word AS usual_spelling,
       first_value(row_count) OVER word AS usual_row_count
FROM spellings
WINDOW word AS (
    PARTITION BY table_name, column_name, nfc_normalize(lower(trim(spelling, ' ')))
    ORDER BY row_count DESC, spelling DESC
)
QUALIFY spelling <> usual_spelling
