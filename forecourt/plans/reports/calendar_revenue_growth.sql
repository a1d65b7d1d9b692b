-- Monthly and year-to-date revenue per country against the same period a year before.
WITH months AS (
    SELECT country, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
           sum(CAST(round(sale_price_usd * 100) AS HUGEINT)) AS cents
    FROM fact_vehicle_sales
    JOIN (SELECT DISTINCT dealer_id, country FROM dim_dealership) USING (dealer_id)
    WHERE dealer_id <> 99999 AND sale_price_usd > 0
    GROUP BY ALL
),
compared AS (
    SELECT m.country, m.sale_month, m.cents,
           sum(o.cents) FILTER (o.sale_month + INTERVAL 1 YEAR = m.sale_month) AS earlier,
           sum(o.cents) FILTER (year(o.sale_month) = year(m.sale_month)) AS ytd,
           sum(o.cents) FILTER (year(o.sale_month) = year(m.sale_month) - 1) AS earlier_ytd
    FROM months m
    JOIN months o ON o.country = m.country AND month(o.sale_month) <= month(m.sale_month)
    GROUP BY m.country, m.sale_month, m.cents
)
SELECT country, sale_month, cents / 100 AS revenue_usd, earlier / 100 AS prior_year_usd,
       CAST(sign(cents - earlier) * sign(earlier)
            * ((20000 * abs(cents - earlier) + abs(earlier)) // nullif(2 * abs(earlier), 0))
            AS DOUBLE) / 100 AS growth_pct,
       ytd / 100 AS ytd_usd, earlier_ytd / 100 AS prior_ytd_usd
FROM compared
