-- Dealers that have sales but no region.
SELECT dealer_id, country, count(*) AS sale_count
FROM fact_vehicle_sales
JOIN (SELECT DISTINCT dealer_id, country, region FROM dim_dealership) USING (dealer_id)
WHERE region IS NULL
GROUP BY ALL
