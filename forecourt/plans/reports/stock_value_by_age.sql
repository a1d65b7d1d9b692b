-- Each dealer's current stock value by days since the last movement.
WITH stock AS (
    SELECT * FROM fact_parts_inventory
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id, part_number
        ORDER BY snapshot_date DESC, on_hand_qty NULLS LAST, reorder_point NULLS LAST,
                 unit_cost_usd NULLS LAST, last_movement_date NULLS LAST, obsolete_flag NULLS LAST
    ) = 1
),
valued AS (
    SELECT *, snapshot_date - last_movement_date AS idle_days,
           on_hand_qty * CAST(round(unit_cost_usd * 100) AS HUGEINT) AS cents
    FROM stock
    WHERE on_hand_qty > 0
)
SELECT dealer_id,
       CASE WHEN idle_days IS NULL THEN 'unknown'
            WHEN idle_days > 365 THEN 'over_365'
            WHEN idle_days > 180 THEN '181_to_365'
            WHEN idle_days > 90 THEN '91_to_180'
            ELSE 'up_to_90' END AS age_band,
       count(*) AS part_count,
       CAST(sum(on_hand_qty) AS BIGINT) AS stock_qty,
       coalesce(sum(cents), 0) / 100 AS stock_value_usd,
       coalesce(sum(cents) FILTER (obsolete_flag), 0) / 100 AS obsolete_value_usd
FROM valued
GROUP BY ALL
