-- Sales, revenue and the dimension members in use, per country, brand and quarter.
WITH sold AS (
    SELECT s.*, d.dealer_id AS member, d.country, date_trunc('quarter', sale_date) AS quarter_start
    FROM fact_vehicle_sales s
    LEFT JOIN (SELECT DISTINCT dealer_id, country FROM dim_dealership) d USING (dealer_id)
)
SELECT country, oem_brand, CAST(year(quarter_start) AS INTEGER) AS sale_year,
       CAST(quarter(quarter_start) AS INTEGER) AS sale_quarter, count(*) AS sale_count,
       count(DISTINCT [member]) AS dealer_count, count(DISTINCT [segment, model]) AS product_count,
       count(DISTINCT sale_date) AS day_count,
       CAST(date_diff('day', quarter_start, quarter_start + INTERVAL 3 MONTH) AS INTEGER)
           AS days_in_quarter,
       CAST(coalesce(sum(CAST(sale_price_usd AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue_usd
FROM sold
GROUP BY country, oem_brand, quarter_start
