-- The ten largest customers per client, sales organisation and year.
WITH totals AS (
    SELECT mandt, vkorg, CAST(year(erdat) AS INT) AS document_year, kunnr,
           coalesce(sum(CAST(vbap.netwr AS DECIMAL(18, 2))), 0) AS total,
           count(DISTINCT vbeln) AS document_count
    FROM vbap JOIN vbak USING (mandt, vbeln)
    WHERE kunnr IS NOT NULL
    GROUP BY ALL
)
SELECT mandt AS client, vkorg AS sales_org, document_year,
       CAST(row_number() OVER (PARTITION BY mandt, vkorg, document_year ORDER BY total DESC, kunnr)
            AS INT) AS value_rank,
       kunnr AS customer_id, name1 AS customer_name, CAST(total AS DOUBLE) AS net_value_usd,
       document_count
FROM totals LEFT JOIN kna1 USING (mandt, kunnr)
QUALIFY value_rank <= 10
