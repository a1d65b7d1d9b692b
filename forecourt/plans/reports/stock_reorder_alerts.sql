-- Spares whose latest count is below the reorder point.
WITH stock AS (
    SELECT * FROM fact_parts_inventory
    QUALIFY row_number() OVER (
        PARTITION BY dealer_id, part_number
        ORDER BY snapshot_date DESC, on_hand_qty NULLS LAST, reorder_point NULLS LAST,
                 unit_cost_usd NULLS LAST, last_movement_date NULLS LAST, obsolete_flag NULLS LAST
    ) = 1
)
SELECT dealer_id, part_number, snapshot_date, on_hand_qty, reorder_point,
       CAST(reorder_point AS BIGINT) - on_hand_qty AS shortfall_qty,
       shortfall_qty * CAST(round(unit_cost_usd * 100) AS HUGEINT) / 100 AS shortfall_usd
FROM stock
WHERE on_hand_qty < reorder_point AND obsolete_flag IS NOT TRUE
