-- One row per home airport and problem.
-- uses: parsed_sites
WITH kept AS (
    SELECT * FROM parsed_sites
    WHERE iso_country = 'US' AND type IN ('small_airport', 'medium_airport', 'large_airport')
)
SELECT ident, 'bad_elevation' AS problem, elevation_ft AS raw_value FROM kept
WHERE elevation_ft <> '' AND elevation IS NULL
UNION ALL
SELECT ident, 'bad_coordinates', coordinates FROM kept
WHERE NOT two_numbers
UNION ALL
SELECT ident, 'impossible_position', coordinates FROM kept
WHERE two_numbers AND (abs(longitude) > 180 OR abs(latitude) > 90 OR (longitude = 0 AND latitude = 0))
UNION ALL
SELECT ident, 'unknown_state', iso_region FROM kept ANTI JOIN state_codes USING (state_code)
UNION ALL
SELECT ident, 'shared_code', local_code FROM kept
WHERE city_code IN (SELECT city_code FROM kept GROUP BY city_code HAVING count(*) > 1)
