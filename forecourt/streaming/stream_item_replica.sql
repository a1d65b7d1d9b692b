-- The ERP items once all changes have arrived.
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
SELECT mandt, vbeln, posnr, matnr, arktx, kwmeng, netwr, werks, meins, last_change_id
FROM items
