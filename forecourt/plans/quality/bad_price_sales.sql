-- Sales whose price is missing, zero or negative.
SELECT sale_id, sale_date, dealer_id, units, sale_price_usd
FROM fact_vehicle_sales
WHERE coalesce(sale_price_usd, 0) <= 0
