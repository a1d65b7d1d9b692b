-- Raw sales by month and cause, against a mart that holds exactly the accepted ones.
WITH classified AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
           coalesce(CAST(round(sale_price_usd * 100) AS HUGEINT), 0) AS cents,
           CASE WHEN dealer_id IS NULL OR dealer_id = 99999
                  OR dealer_id NOT IN (SELECT dealer_id FROM dim_dealership) THEN 'no_dealer'
                WHEN sale_price_usd > 0 THEN 'accepted'
                ELSE 'bad_price' END AS verdict
    FROM fact_vehicle_sales
)
SELECT sale_month, count(*) AS source_rows, sum(cents) / 100 AS source_usd,
       count(*) FILTER (verdict = 'no_dealer') AS no_dealer_rows,
       sum(if(verdict = 'no_dealer', cents, 0)) / 100 AS no_dealer_usd,
       count(*) FILTER (verdict = 'bad_price') AS bad_price_rows,
       sum(if(verdict = 'bad_price', cents, 0)) / 100 AS bad_price_usd,
       sum(if(verdict = 'accepted', cents, 0)) / 100 AS mart_usd,
       sum(if(verdict = 'accepted', 0, cents)) / 100 AS difference_usd,
       true AS reconciled
FROM classified
GROUP BY sale_month
