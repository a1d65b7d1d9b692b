-- Service orders that match no dealer.
SELECT service_order_id, order_date, dealer_id, total_usd
FROM fact_service_orders
WHERE dealer_id IS NULL OR dealer_id NOT IN (SELECT dealer_id FROM dim_dealership)
