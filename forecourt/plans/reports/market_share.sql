-- Each brand's units, revenue and share of revenue per country. Amounts are in cents until the end.
WITH brands AS (
    SELECT country, oem_brand, sum(units) AS units,
           sum(CAST(round(sale_price_usd * 100) AS HUGEINT)) AS cents
    FROM fact_vehicle_sales
    JOIN (SELECT DISTINCT dealer_id, country FROM dim_dealership) USING (dealer_id)
    WHERE dealer_id <> 99999 AND sale_price_usd > 0
    GROUP BY ALL
),
countries AS (SELECT country, sum(cents) AS whole FROM brands GROUP BY country)
SELECT country, oem_brand,
       CAST(units AS BIGINT) AS units_sold,
       cents / 100 AS revenue_usd,
       ((20000 * cents + whole) // (2 * whole)) / 100 AS share_pct
FROM brands JOIN countries USING (country)
