-- The dealers with regions and coordinates wiped, and copies of the first five.
WITH damaged AS (
    SELECT DISTINCT * REPLACE (
        if(dealer_id % 4 = 0, NULL, region) AS region,
        if(dealer_id % 11 = 0, 0, latitude) AS latitude,
        if(dealer_id % 11 = 0, 0, longitude) AS longitude
    )
    FROM dim_dealership
)
SELECT * FROM damaged
UNION ALL
(SELECT * FROM damaged ORDER BY dealer_id LIMIT 5)
