-- Documents whose header and items lack each other or differ in value.
WITH items AS (
    SELECT mandt, vbeln, count(*) AS item_rows, sum(CAST(netwr AS DECIMAL(18, 2))) AS total
    FROM vbap
    GROUP BY ALL
),
compared AS (
    SELECT *, CAST(netwr AS DECIMAL(18, 2)) - total AS difference
    FROM vbak FULL JOIN items USING (mandt, vbeln)
)
SELECT mandt, vbeln,
       CASE WHEN erdat IS NULL THEN 'no_header'
            WHEN item_rows IS NULL THEN 'no_items'
            WHEN difference IS NULL THEN 'missing_value'
            ELSE 'value_differs' END AS finding,
       netwr AS header_usd, coalesce(item_rows, 0) AS item_count,
       CAST(total AS DOUBLE) AS items_usd, CAST(difference AS DOUBLE) AS difference_usd
FROM compared
WHERE difference IS DISTINCT FROM 0
