-- The flat item table as it would be if curated anew after all changes.
WITH deciding AS (
    SELECT * FROM vbap_changes
    QUALIFY row_number() OVER (
        PARTITION BY mandt, vbeln, posnr ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
items AS (
    SELECT *, CAST(NULL AS BIGINT) AS last_change_id
    FROM vbap ANTI JOIN deciding USING (mandt, vbeln, posnr)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, changed_at, change_type), change_id AS last_change_id
    FROM deciding
    WHERE change_type <> 'D'
)
SELECT mandt AS client, vbeln AS document_id, posnr AS item_position, erdat AS created_date,
       items.netwr AS net_value_usd, matnr AS material_id, maktx AS material_description,
       name1 AS customer_name, werks AS plant, last_change_id
FROM items
JOIN vbak USING (mandt, vbeln)
LEFT JOIN kna1 USING (mandt, kunnr)
LEFT JOIN mara USING (mandt, matnr)
