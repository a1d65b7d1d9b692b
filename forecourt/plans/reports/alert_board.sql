-- The open satisfaction, volume, margin, inventory and staleness alerts.
WITH raised (alert_name, entity, observed, threshold) AS (
    SELECT 'low_score', CAST(dealer_id AS VARCHAR), avg(csi_score), 4
    FROM fact_service_orders
    WHERE csi_score BETWEEN 1 AND 5
    GROUP BY dealer_id HAVING avg(csi_score) < 4
    UNION ALL
    SELECT 'low_volume_brand', oem_brand, count(*), 10
    FROM fact_vehicle_sales
    WHERE dealer_id <> 99999 AND sale_price_usd > 0
    GROUP BY oem_brand HAVING count(*) < 10
    UNION ALL
    SELECT 'negative_margin', CAST(dealer_id AS VARCHAR), count(*), 0
    FROM fact_vehicle_sales
    WHERE vehicle_cost_usd > sale_price_usd
    GROUP BY dealer_id
    UNION ALL
    SELECT 'obsolete_moved', CAST(dealer_id AS VARCHAR), count(*), 0
    FROM fact_parts_inventory
    WHERE obsolete_flag AND last_movement_date >= DATE '2026-06-01'
    GROUP BY dealer_id
    UNION ALL
    SELECT 'stale_sales', CAST(dealer_id AS VARCHAR),
           (SELECT max(sale_date) FROM fact_vehicle_sales) - max(sale_date) AS silent_days, 30
    FROM fact_vehicle_sales
    GROUP BY dealer_id HAVING silent_days > 30
)
SELECT alert_name, entity, CAST(observed AS DOUBLE) AS observed,
       CAST(threshold AS DOUBLE) AS threshold
FROM raised
WHERE entity IS NOT NULL
