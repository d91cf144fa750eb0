-- Each file's rows by kind of repetition.
-- uses: typed_arrivals
WITH records AS (
    SELECT *, count(*) AS copies FROM typed_arrivals GROUP BY ALL
), classified AS (
    SELECT
        file_month,
        copies,
        CASE WHEN admnum IS NULL OR admnum = 0 OR arrival_date IS NULL THEN 'unidentified'
             WHEN rank() OVER (PARTITION BY admnum, arrival_date ORDER BY file_month, cicid) > 1 THEN 'refiled'
             WHEN arrival_date > min(arrival_date) OVER (PARTITION BY admnum) THEN 'reentry'
             ELSE 'first' END AS kind
    FROM records
)
SELECT
    file_month,
    sum(copies)::BIGINT AS row_count,
    sum(copies - 1)::BIGINT AS exact_copies,
    count(*) FILTER (kind = 'unidentified') AS unidentified,
    count(*) FILTER (kind = 'refiled') AS refiled,
    count(*) FILTER (kind = 'reentry') AS reentries,
    count(*) FILTER (kind = 'first') AS first_entries
FROM classified
GROUP BY ALL
