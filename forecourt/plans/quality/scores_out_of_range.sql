-- Service orders whose score is off the scale.
SELECT service_order_id, order_date, dealer_id, csi_score
FROM fact_service_orders
WHERE csi_score NOT BETWEEN 1 AND 5
