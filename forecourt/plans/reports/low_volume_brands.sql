-- Brands with fewer than ten valid sales.
SELECT oem_brand, count(*) AS sale_count
FROM fact_vehicle_sales
WHERE dealer_id <> 99999 AND sale_price_usd > 0
GROUP BY oem_brand
HAVING count(*) < 10
