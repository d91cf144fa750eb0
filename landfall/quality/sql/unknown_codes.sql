-- Codes in use that their lookup lacks.
-- uses: typed_arrivals
WITH used AS (
    SELECT 'i94addr' AS field, i94addr AS code, file_month FROM typed_arrivals
    UNION ALL SELECT 'i94port', i94port, file_month FROM typed_arrivals
    UNION ALL SELECT 'i94res', origin_code::VARCHAR, file_month FROM typed_arrivals
    UNION ALL SELECT 'i94cit', citizenship_code::VARCHAR, file_month FROM typed_arrivals
), listed AS (
    SELECT 'i94addr' AS field, state_code AS code FROM state_codes
    UNION SELECT 'i94port', port_code FROM port_codes
    UNION SELECT unnest(['i94res', 'i94cit']), country_code FROM country_codes
), unlisted AS (
    SELECT field, code, count(*) AS row_count, count(DISTINCT file_month) AS files, min(file_month) AS first_file
    FROM used ANTI JOIN listed USING (field, code)
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT u.*, l.code AS suggestion
FROM unlisted u
LEFT JOIN listed l ON l.field = u.field AND l.code = upper(trim(u.code, ' '))
