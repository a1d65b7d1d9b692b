-- Sales whose cost is above their price.
SELECT sale_id, sale_date, dealer_id, sale_price_usd, vehicle_cost_usd,
       CAST(CAST(vehicle_cost_usd AS DECIMAL(18, 2)) - CAST(sale_price_usd AS DECIMAL(18, 2))
            AS DOUBLE) AS loss_usd
FROM fact_vehicle_sales
WHERE vehicle_cost_usd > sale_price_usd
