-- Every arrival paired with every profile and large airport of its state, and the pairings counted.
-- uses: arrivals_dimension, demographics_dimension, airports_dimension
SELECT
    a.year, a.month, a.origin_country, a.state, state_code, count(*) AS number_immigrants,
    median_age, percentage_male, percentage_female, percentage_veterans, percentage_foreign_born,
    afroamerican AS percentage_afroamerican, asian AS percentage_asian, latino AS percentage_latino,
    native AS percentage_native, white AS percentage_white,
    name AS airport_name, x_coordinate, y_coordinate
FROM arrivals_dimension a
JOIN demographics_dimension USING (state_code)
JOIN airports_dimension USING (state_code)
WHERE type = 'large_airport'
GROUP BY ALL
