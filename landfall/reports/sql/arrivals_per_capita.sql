-- Each state's arrivals against its population and large airports.
-- uses: usable_arrivals, cities, airports_dimension
WITH states AS (
    SELECT
        state_code,
        (SELECT count(*) FROM usable_arrivals WHERE state_code = s.state_code) AS arrivals,
        (SELECT sum(population)::BIGINT FROM cities WHERE state_code = s.state_code) AS population,
        (SELECT count(*) FROM airports_dimension WHERE state_code = s.state_code AND type = 'large_airport')
            AS large_airports
    FROM state_codes s
)
SELECT
    state_code, arrivals, population, if(population > 0, 1000 * arrivals / population, NULL) AS per_thousand,
    large_airports, arrivals / nullif(large_airports, 0) AS per_large_airport
FROM states
