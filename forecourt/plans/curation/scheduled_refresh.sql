-- Row counts and control totals of the four derived tables, worked out from the inputs.
WITH dealers AS (SELECT DISTINCT dealer_id, country, region FROM dim_dealership),
sales AS (SELECT * FROM fact_vehicle_sales JOIN dealers USING (dealer_id) WHERE dealer_id <> 99999),
kpi_rows AS (
    SELECT sale_date, country, region, if(region IS NULL, 'sales', 'both') FROM sales
    UNION
    SELECT order_date, country, region, if(region IS NULL, 'service', 'both')
    FROM fact_service_orders JOIN dealers USING (dealer_id)
),
totals (table_name, layer, row_count, total) AS (
    SELECT 'sales_document_flat', 'silver', count(*), sum(CAST(netwr AS DECIMAL(18, 2)))
    FROM vbap SEMI JOIN vbak USING (mandt, vbeln)
    UNION ALL
    SELECT 'dealer_service_summary', 'bronze', count(DISTINCT [dealer_id]),
           sum(CAST(total_usd AS DECIMAL(18, 2)))
    FROM fact_service_orders
    UNION ALL
    SELECT 'dealer_monthly_sales', 'gold',
           count(DISTINCT (dealer_id, date_trunc('month', sale_date))),
           sum(CAST(sale_price_usd AS DECIMAL(18, 2)))
    FROM sales
    WHERE sale_price_usd > 0
    UNION ALL
    SELECT 'daily_kpis', 'gold', (SELECT count(*) FROM kpi_rows),
           sum(CAST(sale_price_usd AS DECIMAL(18, 2)))
    FROM sales
)
SELECT table_name, layer, row_count, CAST(coalesce(total, 0) AS DOUBLE) AS control_total_usd
FROM totals
