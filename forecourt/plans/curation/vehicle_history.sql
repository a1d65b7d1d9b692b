-- One record per vehicle across valid sales and all service orders.
WITH named AS (
    SELECT * REPLACE (
        translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vin
    )
    FROM (
        FROM fact_vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0
        UNION ALL BY NAME
        FROM fact_service_orders
    )
    WHERE ltrim(trim(vin, ' '), '0') <> ''
),
spaced AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY vin ORDER BY order_date) AS gap
    FROM named
)
SELECT vin, count(DISTINCT sale_id) AS sale_count, min(sale_date) AS first_sale_date,
       count(service_order_id) AS visit_count,
       CAST(coalesce(sum(CAST(total_usd AS DECIMAL(18, 2))), 0) AS DOUBLE) AS service_total_usd,
       max(order_date) AS last_visit_date,
       last(dealer_id ORDER BY order_date, service_order_id) FILTER (order_date IS NOT NULL)
           AS last_dealer_id,
       CAST(max(gap) AS INTEGER) AS longest_gap_days,
       coalesce(min(order_date) < min(sale_date), false) AS serviced_before_sale,
       count(DISTINCT oem_brand) > 1 AS brand_conflict
FROM spaced
GROUP BY vin
