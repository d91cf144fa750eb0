-- Arrivals per month, origin, port and state, with the largest airport that has the port's code.
-- uses: usable_arrivals, airports_dimension
WITH port_airports AS (
    SELECT DISTINCT ON (city_code) *
    FROM airports_dimension
    ORDER BY city_code, list_position(['large_airport', 'medium_airport', 'small_airport'], type), ident NULLS FIRST
)
SELECT
    year, month, origin_country, port_code AS city_code, a.state_code, count(*) AS number_immigrants,
    p.ident AS airport_ident, p.name AS airport_name, p.state_code AS airport_state_code
FROM usable_arrivals a
LEFT JOIN port_airports p ON p.city_code = a.port_code
GROUP BY ALL
