-- Raw rows per file and outcome of the cleaning.
-- uses: typed_arrivals
WITH outcomes AS (
    SELECT
        file_month,
        CASE WHEN i94addr IS NULL THEN 'null_state'
             WHEN origin_code IS NULL THEN 'null_origin'
             WHEN i94addr NOT IN (SELECT state_code FROM state_codes) THEN 'unknown_state'
             WHEN i94port IS NULL OR i94port NOT IN (SELECT port_code FROM port_codes) THEN 'unknown_port'
             WHEN origin_code::VARCHAR NOT IN (SELECT country_code FROM country_codes) THEN 'kept_unknown_origin'
             ELSE 'kept' END AS outcome
    FROM typed_arrivals
)
SELECT
    file_month, outcome, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS percentage
FROM outcomes
GROUP BY file_month, outcome
