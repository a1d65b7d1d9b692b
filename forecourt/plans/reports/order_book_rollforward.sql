-- The order book per organisation and month, from each item's state at the month's two ends.
WITH events AS (
    SELECT mandt, vbeln, posnr, coalesce(changed_at, '-infinity') AS since, change_id,
           CASE WHEN change_type IS DISTINCT FROM 'D'
                THEN CAST(coalesce(netwr, 0) AS DECIMAL(18, 2)) END AS worth
    FROM (FROM vbap UNION ALL BY NAME FROM vbap_changes)
),
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH
    )) AS begins
    FROM vbap_changes
),
states AS (
    SELECT mandt, vbeln, begins,
           last(worth ORDER BY since, change_id) FILTER (since < begins) AS opening,
           last(worth ORDER BY since, change_id) FILTER (since < begins + INTERVAL 1 MONTH) AS closing
    FROM events, months
    GROUP BY mandt, vbeln, posnr, begins
)
SELECT mandt AS client, vkorg AS sales_org, CAST(begins AS DATE) AS book_month,
       CAST(coalesce(sum(opening), 0) AS DOUBLE) AS opening_usd,
       CAST(coalesce(sum(closing) FILTER (opening IS NULL), 0) AS DOUBLE) AS added_usd,
       CAST(coalesce(sum(closing - opening), 0) AS DOUBLE) AS changed_usd,
       CAST(coalesce(sum(opening) FILTER (closing IS NULL), 0) AS DOUBLE) AS removed_usd,
       CAST(coalesce(sum(closing), 0) AS DOUBLE) AS closing_usd, count(closing) AS closing_items
FROM states LEFT JOIN vbak USING (mandt, vbeln)
GROUP BY ALL
