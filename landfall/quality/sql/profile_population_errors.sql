-- The population behind each listed state's profile against the sum over its cities.
-- uses: state_race_totals, cities
SELECT *, 100 * (profile_population - city_population) / nullif(city_population, 0) AS error_pct
FROM (SELECT state_code, count(*) AS cities, sum(population)::BIGINT AS city_population FROM cities GROUP BY ALL)
JOIN (SELECT DISTINCT state_code, total::BIGINT AS profile_population FROM state_race_totals) USING (state_code)
WHERE state_code IN (SELECT state_code FROM state_codes)
