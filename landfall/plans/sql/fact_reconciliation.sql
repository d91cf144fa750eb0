-- What the fact makes of each month and state of the arrivals dimension.
-- uses: arrivals_dimension, demographics_dimension, airports_dimension, fact_table
WITH compared AS (
    SELECT
        a.*,
        (SELECT count(*) FROM demographics_dimension WHERE state_code = a.state_code) AS profiles,
        (SELECT count(*) FROM airports_dimension WHERE state_code = a.state_code AND type = 'large_airport')
            AS large_airports,
        (SELECT coalesce(sum(number_immigrants), 0)::BIGINT FROM fact_table
         WHERE state_code = a.state_code AND year IS NOT DISTINCT FROM a.year AND month IS NOT DISTINCT FROM a.month)
            AS fact_sum
    FROM (SELECT year, month, state_code, count(*) AS arrivals FROM arrivals_dimension GROUP BY ALL) a
)
SELECT
    *,
    if(profiles = 0, 'no_profile', if(large_airports = 0, 'no_airport', if(fact_sum > arrivals, 'inflated', 'exact')))
        AS status
FROM compared
