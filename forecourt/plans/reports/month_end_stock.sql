-- Stock per dealer and category at each month end, from the count that stands on that day.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH
    )) AS begins
    FROM fact_parts_inventory
),
standing AS (
    FROM fact_parts_inventory JOIN months ON snapshot_date <= last_day(begins)
    QUALIFY row_number() OVER (
        PARTITION BY begins, dealer_id, part_number
        ORDER BY snapshot_date DESC, on_hand_qty, reorder_point, unit_cost_usd, last_movement_date,
                 obsolete_flag, part_category
    ) = 1
)
SELECT last_day(begins) AS month_end, dealer_id, part_category, count(*) AS part_count,
       count(*) FILTER (snapshot_date < begins) AS carried_count,
       CAST(coalesce(sum(on_hand_qty) FILTER (on_hand_qty > 0), 0) AS BIGINT) AS stock_qty,
       CAST(coalesce(
           sum(on_hand_qty * CAST(unit_cost_usd AS DECIMAL(28, 2))) FILTER (on_hand_qty > 0), 0
       ) AS DOUBLE) AS stock_value_usd
FROM standing
GROUP BY ALL
