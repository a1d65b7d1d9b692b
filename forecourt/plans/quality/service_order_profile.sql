-- Nulls, distinct count and range of every column of the service orders.
WITH numbers AS (
    FROM (
        SELECT CAST(COLUMNS('dealer_id|labor_hours|_usd|csi_score') AS DOUBLE)
        FROM fact_service_orders
    ) UNPIVOT (number FOR column_name IN (COLUMNS(*)))
),
texts AS (
    FROM (
        SELECT CAST(COLUMNS('service_order_id|order_date|vin|service_type|status') AS VARCHAR)
        FROM fact_service_orders
    ) UNPIVOT (content FOR column_name IN (COLUMNS(*)))
),
cells AS (FROM numbers UNION ALL BY NAME FROM texts)
SELECT column_name,
       (SELECT count(*) FROM fact_service_orders) AS row_count,
       (SELECT count(*) FROM fact_service_orders) - count(number) - count(content) AS null_count,
       count(DISTINCT number) + count(DISTINCT content) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number,
       min(content) AS min_text, max(content) AS max_text
FROM (DESCRIBE fact_service_orders) LEFT JOIN cells USING (column_name)
GROUP BY column_name
