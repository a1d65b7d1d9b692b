-- Every version of each ERP item, with its validity period.
WITH item_events AS (
    SELECT *, 'snapshot' AS change_type FROM vbap
    UNION ALL BY NAME
    SELECT DISTINCT * FROM vbap_changes
),
periods AS (
    SELECT *, lead(changed_at) OVER (
                  PARTITION BY mandt, vbeln, posnr ORDER BY changed_at NULLS FIRST, change_id
              ) AS valid_to
    FROM item_events
)
SELECT mandt, vbeln, posnr,
       CAST(row_number() OVER (
           PARTITION BY mandt, vbeln, posnr ORDER BY changed_at NULLS FIRST, change_id
       ) AS INT) AS version_no,
       change_id, matnr, kwmeng, netwr, werks, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS _is_current
FROM periods
WHERE change_type <> 'D'
