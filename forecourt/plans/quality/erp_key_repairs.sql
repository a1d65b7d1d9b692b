-- Broken ERP keys that match exactly one existing key but for leading zeros or padding.
WITH used (link_name, mandt, number, netwr) AS (
    SELECT 'item_header', mandt, vbeln, netwr FROM vbap
    UNION ALL
    SELECT 'header_customer', mandt, kunnr, netwr FROM vbak
    UNION ALL
    SELECT 'item_material', mandt, matnr, netwr FROM vbap
),
existing (link_name, mandt, number) AS (
    SELECT 'item_header', mandt, vbeln FROM vbak
    UNION ALL
    SELECT 'header_customer', mandt, kunnr FROM kna1
    UNION ALL
    SELECT 'item_material', mandt, matnr FROM mara
),
broken AS (
    SELECT link_name, mandt, number AS missing_key, count(*) AS row_count,
           CAST(sum(CAST(netwr AS DECIMAL(18, 2))) AS DOUBLE) AS net_value_usd
    FROM used ANTI JOIN existing USING (link_name, mandt, number)
    WHERE number IS NOT NULL
    GROUP BY ALL
)
SELECT b.*, min(e.number) AS proposed_key
FROM broken b
JOIN existing e ON e.link_name = b.link_name AND e.mandt = b.mandt
               AND ltrim(trim(e.number, ' '), '0') = ltrim(trim(b.missing_key, ' '), '0')
WHERE trim(b.missing_key, ' ') <> '' AND trim(e.number, ' ') <> ''
GROUP BY ALL
HAVING count(*) = 1
