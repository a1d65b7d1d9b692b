-- Integrity, inventory and report-field defects, each beside the number checked.
SELECT 'orphan_service_orders' AS check_name, count(*) AS checked_count,
       count(*) - count(*) FILTER (dealer_id IN (SELECT dealer_id FROM dim_dealership))
           AS found_count
FROM fact_service_orders
UNION ALL
SELECT 'obsolete_recently_moved', count(*),
       count(*) FILTER (obsolete_flag AND last_movement_date >= DATE '2026-06-01')
FROM fact_parts_inventory
UNION ALL
SELECT 'negative_margin', count(*), count(*) FILTER (vehicle_cost_usd > sale_price_usd)
FROM fact_vehicle_sales
UNION ALL
SELECT 'low_volume_brands', count(*), count(*) FILTER (sale_count < 10)
FROM (
    SELECT count(*) AS sale_count
    FROM fact_vehicle_sales
    WHERE dealer_id <> 99999 AND sale_price_usd > 0
    GROUP BY oem_brand
)
UNION ALL
SELECT 'active_dealers_missing_region', count(DISTINCT dealer_id),
       count(DISTINCT dealer_id) FILTER (region IS NULL)
FROM dim_dealership SEMI JOIN fact_vehicle_sales USING (dealer_id)
UNION ALL
SELECT 'zero_coordinates', count(*), count(*) FILTER (latitude = 0 AND longitude = 0)
FROM dim_dealership
