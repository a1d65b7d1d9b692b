-- Dealers whose mean score on the scale is below 4.
SELECT dealer_id, ((200 * sum(csi_score) + count(*)) // (2 * count(*))) / 100 AS csi_avg
FROM fact_service_orders
WHERE csi_score BETWEEN 1 AND 5
GROUP BY dealer_id
HAVING sum(csi_score) < 4 * count(*)
