-- Weekday, lag and rolling mean of order counts, over each dealer's days with orders.
WITH daily AS (
    SELECT dealer_id, order_date, count(*) AS order_count FROM fact_service_orders GROUP BY ALL
)
SELECT *, CAST(dayofweek(order_date) + 1 AS INT) AS day_of_week,
       lag(order_count, 7) OVER history AS lag_7d,
       avg(order_count) OVER (history ROWS 6 PRECEDING) AS rolling_mean_7d
FROM daily
WINDOW history AS (PARTITION BY dealer_id ORDER BY order_date)
QUALIFY row_number() OVER history > 7
