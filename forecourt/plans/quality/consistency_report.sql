-- The seven core defect counts against their bands.
WITH counted (check_name, found_count, low, high) AS (
    SELECT 'total_mismatch', count(*), 80, 320
    FROM fact_service_orders
    WHERE round(total_usd * 100) <> round(parts_cost_usd * 100) + round(labor_cost_usd * 100)
    UNION ALL
    SELECT 'score_out_of_range', count(*), 10, 90
    FROM fact_service_orders WHERE csi_score NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'null_region', count(*), 10, NULL FROM dim_dealership WHERE region IS NULL
    UNION ALL
    SELECT 'duplicate_dealer_id', count(*), 1, NULL
    FROM (SELECT 1 FROM dim_dealership GROUP BY dealer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'duplicate_sale_id', count(*), 1, NULL
    FROM (SELECT 1 FROM fact_vehicle_sales GROUP BY sale_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'orphan_sales', count(dealer_id), 20, 100
    FROM fact_vehicle_sales ANTI JOIN dim_dealership USING (dealer_id)
    UNION ALL
    SELECT 'bad_price', count(*), 0, NULL
    FROM fact_vehicle_sales WHERE coalesce(sale_price_usd, 0) <= 0
)
SELECT check_name, found_count, CAST(low AS BIGINT) AS min_count, CAST(high AS BIGINT) AS max_count,
       found_count BETWEEN low AND coalesce(high, found_count) AS passed
FROM counted
