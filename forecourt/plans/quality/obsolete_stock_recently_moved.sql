-- Stock counts of obsolete spares that moved recently.
SELECT snapshot_date, dealer_id, part_number, on_hand_qty, last_movement_date
FROM fact_parts_inventory
WHERE obsolete_flag AND last_movement_date >= DATE '2026-06-01'
