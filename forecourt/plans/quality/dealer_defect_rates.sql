-- Defective sales and service rows per dealer id.
WITH classified AS (
    SELECT dealer_id, true AS is_sale,
           coalesce(sale_price_usd, 0) <= 0 OR sale_price_usd < vehicle_cost_usd
               OR count(*) OVER (PARTITION BY sale_id) > 1 AS bad
    FROM fact_vehicle_sales
    UNION ALL
    SELECT dealer_id, false,
           csi_score NOT BETWEEN 1 AND 5 OR
           round(total_usd * 100) <> round(parts_cost_usd * 100) + round(labor_cost_usd * 100)
    FROM fact_service_orders
)
SELECT dealer_id, (dealer_id IN (SELECT dealer_id FROM dim_dealership)) IS TRUE AS is_known,
       count(*) FILTER (is_sale) AS sales_rows,
       count(*) FILTER (is_sale AND bad) AS bad_sales,
       count(*) FILTER (NOT is_sale) AS order_rows,
       count(*) FILTER (NOT is_sale AND bad) AS bad_orders,
       count(*) FILTER (bad) / count(*) AS defect_rate
FROM classified
GROUP BY dealer_id
