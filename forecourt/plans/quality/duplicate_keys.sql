-- Dealer and sale ids on several rows, with their number of different rows.
SELECT 'dim_dealership' AS table_name, CAST(dealer_id AS VARCHAR) AS key_value,
       count(*) AS row_count, count(DISTINCT whole_row) AS version_count
FROM dim_dealership whole_row
GROUP BY dealer_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_vehicle_sales', sale_id, count(*), count(DISTINCT whole_row)
FROM fact_vehicle_sales whole_row
GROUP BY sale_id HAVING count(*) > 1
