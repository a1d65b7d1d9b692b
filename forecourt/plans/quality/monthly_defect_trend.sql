-- The rate of each row-level defect by month.
WITH tested (business_date, check_name, offends) AS (
    SELECT sale_date, unnest(['orphan_sales', 'bad_price', 'negative_margin']),
           unnest([
               dealer_id IS NOT NULL AND dealer_id NOT IN (SELECT dealer_id FROM dim_dealership),
               coalesce(sale_price_usd, 0) <= 0,
               vehicle_cost_usd > sale_price_usd
           ])
    FROM fact_vehicle_sales
    UNION ALL
    SELECT order_date, unnest(['orphan_service_orders', 'total_mismatch', 'score_out_of_range']),
           unnest([
               dealer_id IS NULL OR dealer_id NOT IN (SELECT dealer_id FROM dim_dealership),
               round(total_usd * 100) <> round(parts_cost_usd * 100) + round(labor_cost_usd * 100),
               csi_score NOT BETWEEN 1 AND 5
           ])
    FROM fact_service_orders
)
SELECT CAST(date_trunc('month', business_date) AS DATE) AS business_month, check_name,
       count(*) AS checked_count, count(*) FILTER (offends) AS found_count,
       found_count / checked_count AS defect_rate
FROM tested
GROUP BY business_month, check_name
