-- Weekday, lag and rolling mean of each dealer's order counts, with closed days as 0.
WITH daily AS (
    SELECT dealer_id, order_date, count(*) AS n FROM fact_service_orders GROUP BY ALL
),
calendar AS (
    SELECT dealer_id,
           CAST(unnest(generate_series(min(order_date) + 7, max(order_date), INTERVAL 1 DAY))
                AS DATE) AS order_date
    FROM daily
    GROUP BY dealer_id
)
SELECT c.dealer_id, c.order_date,
       max(if(d.order_date = c.order_date, n, 0)) AS order_count,
       CAST(dayofweek(c.order_date) + 1 AS INT) AS day_of_week,
       max(if(d.order_date = c.order_date - 7, n, 0)) AS lag_7d,
       sum(if(d.order_date > c.order_date - 7, n, 0)) / 7 AS rolling_mean_7d
FROM calendar c
LEFT JOIN daily d ON d.dealer_id IS NOT DISTINCT FROM c.dealer_id
                 AND d.order_date BETWEEN c.order_date - 7 AND c.order_date
GROUP BY c.dealer_id, c.order_date
