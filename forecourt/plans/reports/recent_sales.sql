-- Four columns of the sales in the 365 days before the reporting date, or later.
SELECT dealer_id, sale_date, sale_price_usd, oem_brand
FROM fact_vehicle_sales
WHERE sale_date >= DATE '2026-07-01' - 365
