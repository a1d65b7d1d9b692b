-- Service orders whose total is not the sum of spares and labour.
SELECT service_order_id, order_date, dealer_id, parts_cost_usd, labor_cost_usd, total_usd,
       CAST(CAST(total_usd AS DECIMAL(18, 2)) - CAST(parts_cost_usd AS DECIMAL(18, 2))
            - CAST(labor_cost_usd AS DECIMAL(18, 2)) AS DOUBLE) AS difference_usd
FROM fact_service_orders
WHERE difference_usd <> 0
