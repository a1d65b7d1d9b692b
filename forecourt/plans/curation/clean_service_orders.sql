-- Each service order's verdict.
WITH tested AS (
    SELECT *, (csi_score BETWEEN 1 AND 5) IS TRUE AS good_score,
           (round(total_usd * 100) = round(parts_cost_usd * 100) + round(labor_cost_usd * 100))
               IS TRUE AS good_total
    FROM fact_service_orders
)
SELECT service_order_id, csi_score, total_usd,
       CASE WHEN NOT good_score AND NOT good_total THEN 'bad_both'
            WHEN NOT good_score THEN 'bad_score'
            WHEN NOT good_total THEN 'bad_total'
            ELSE 'clean' END AS verdict
FROM tested
