-- The home country's airports.
-- uses: parsed_sites
SELECT
    nullif(ident, '') AS ident, type, nullif(name, '') AS name, elevation AS elevation_ft, iso_country AS country,
    state_code, city_code, nullif(municipality, '') AS municipality, longitude AS x_coordinate, latitude AS y_coordinate
FROM parsed_sites
WHERE iso_country = 'US' AND type IN ('small_airport', 'medium_airport', 'large_airport')
