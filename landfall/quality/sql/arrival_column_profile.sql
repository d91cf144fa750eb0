-- Exact statistics of every raw arrival column.
WITH cells AS (
    SELECT column_name, cell.kind AS kind, cell.text AS text
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM i94_arrivals)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT
        column_name,
        kind = 'VARCHAR' AS is_text,
        CASE WHEN kind <> 'DOUBLE' THEN text
             WHEN isfinite(text::DOUBLE) THEN (text::DOUBLE + 0.0)::VARCHAR END AS value,
        count(*) AS n
    FROM cells
    GROUP BY ALL
    UNION ALL
    SELECT column_name, column_type = 'VARCHAR', NULL, 0 FROM (DESCRIBE i94_arrivals)
)
SELECT
    column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    min(if(is_text, NULL, value)::DOUBLE) AS min_value,
    max(if(is_text, NULL, value)::DOUBLE) AS max_value,
    if(is_text, coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0), NULL)::BIGINT AS blank_count,
    if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM counts
GROUP BY column_name, is_text
