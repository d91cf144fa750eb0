-- One decoded row per usable arrival.
-- uses: usable_arrivals
SELECT id, year, month, origin_country, port_code AS city_code, city, state_code, state_name AS state, file_month
FROM usable_arrivals
JOIN port_codes USING (port_code)
JOIN state_codes USING (state_code)
