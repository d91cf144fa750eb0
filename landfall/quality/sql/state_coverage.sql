-- What each source holds about every state code.
-- uses: airports_dimension
WITH codes AS (
    SELECT state_code FROM state_codes
    UNION SELECT state_code FROM city_demographics
    UNION SELECT state_code FROM airports_dimension
)
SELECT
    c.state_code,
    s.state_name AS lookup_name,
    (SELECT coalesce(list(DISTINCT state ORDER BY state), []) FROM city_demographics
     WHERE state_code = c.state_code AND state IS NOT NULL) AS demographics_names,
    EXISTS (FROM city_demographics WHERE state_code = c.state_code AND state <> s.state_name) AS name_conflict,
    (SELECT count(DISTINCT city) FROM city_demographics WHERE state_code = c.state_code) AS cities,
    (SELECT count(*) FROM airports_dimension WHERE state_code = c.state_code AND type = 'small_airport')
        AS small_airports,
    (SELECT count(*) FROM airports_dimension WHERE state_code = c.state_code AND type = 'medium_airport')
        AS medium_airports,
    (SELECT count(*) FROM airports_dimension WHERE state_code = c.state_code AND type = 'large_airport')
        AS large_airports,
    (SELECT count(*) FROM i94_arrivals WHERE i94addr = c.state_code) AS raw_arrivals
FROM codes c
LEFT JOIN state_codes s ON s.state_code = c.state_code
WHERE c.state_code IS NOT NULL
