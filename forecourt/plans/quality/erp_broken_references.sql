-- Keys that ERP rows refer to but that do not exist within their client.
WITH broken (link_name, mandt, missing_key, netwr) AS (
    SELECT 'item_header', mandt, vbeln, netwr FROM vbap ANTI JOIN vbak USING (mandt, vbeln)
    UNION ALL
    SELECT 'header_customer', mandt, kunnr, netwr FROM vbak ANTI JOIN kna1 USING (mandt, kunnr)
    UNION ALL
    SELECT 'item_material', mandt, matnr, netwr FROM vbap ANTI JOIN mara USING (mandt, matnr)
)
SELECT link_name, mandt, missing_key, count(*) AS row_count,
       CAST(sum(CAST(netwr AS DECIMAL(18, 2))) AS DOUBLE) AS net_value_usd
FROM broken
WHERE missing_key IS NOT NULL
GROUP BY ALL
