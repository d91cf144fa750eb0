-- The distance between each file's mix of values and that of the file before it.
-- uses: typed_arrivals
WITH cells AS (
    SELECT
        file_month,
        unnest(['i94res', 'i94port', 'i94addr', 'i94mode', 'i94visa']) AS field,
        unnest([origin_code::VARCHAR, i94port, i94addr, mode_code::VARCHAR, visa_code::VARCHAR]) AS value
    FROM typed_arrivals
), shares AS (
    SELECT file_month, field, value, count(*) / sum(count(*)) OVER (PARTITION BY file_month, field) AS share
    FROM cells
    GROUP BY file_month, field, value
), carried AS (
    SELECT
        (SELECT min(file_month) FROM i94_arrivals WHERE file_month > s.file_month) AS file_month, field, value, share
    FROM shares s
), compared AS (
    SELECT coalesce(a.file_month, b.file_month) AS file_month, coalesce(a.field, b.field) AS field,
           a.share AS later, b.share AS earlier
    FROM shares a
    FULL JOIN carried b ON a.file_month = b.file_month AND a.field = b.field AND a.value IS NOT DISTINCT FROM b.value
)
SELECT
    file_month,
    field,
    sum(abs(coalesce(later, 0) - coalesce(earlier, 0))) / 2 AS distance,
    count(*) FILTER (earlier IS NULL) AS new_values,
    count(*) FILTER (later IS NULL) AS gone_values
FROM compared
WHERE file_month > (SELECT min(file_month) FROM i94_arrivals)
GROUP BY ALL
