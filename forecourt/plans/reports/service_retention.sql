-- Per month of first sale: the vehicles that come in for service within a year, and their spend.
WITH vehicles AS (
    SELECT translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS vehicle,
           min(sale_date) AS sale_date
    FROM fact_vehicle_sales
    WHERE dealer_id <> 99999 AND sale_price_usd > 0 AND NOT regexp_full_match(vin, ' *0* *')
    GROUP BY vehicle
),
visits AS (
    SELECT translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS vehicle,
           order_date, total_usd
    FROM fact_service_orders
)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
       count(DISTINCT v.vehicle) AS vehicles_sold,
       count(DISTINCT o.vehicle) AS vehicles_returned,
       count(o.vehicle) AS visit_count,
       CAST(coalesce(sum(CAST(total_usd AS DECIMAL(18, 2))), 0) AS DOUBLE) AS service_total_usd,
       vehicles_returned / vehicles_sold AS retention_rate
FROM vehicles v
LEFT JOIN visits o ON o.vehicle = v.vehicle AND order_date BETWEEN sale_date + 1 AND sale_date + 365
GROUP BY sale_month
