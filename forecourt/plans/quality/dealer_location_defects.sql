-- Dealer rows without a region or at coordinates (0, 0), once for each defect.
SELECT 'null_region' AS defect, dealer_id, dealer_code, region, latitude, longitude
FROM dim_dealership
WHERE region IS NULL
UNION ALL
SELECT 'zero_coordinates', dealer_id, dealer_code, region, latitude, longitude
FROM dim_dealership
WHERE latitude = 0 AND longitude = 0
