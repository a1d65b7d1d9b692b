-- Per document: the counts behind the base quality rules, and whether it fails them.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS content
    FROM words
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
counted AS (SELECT *, count(content) OVER (PARTITION BY doc_id, content) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS covered
    FROM counted
),
repeats AS (SELECT doc_id, count(*) AS repeated FROM judged WHERE covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
