-- The mean state profile over each origin's arrivals.
-- uses: usable_arrivals, mean_state_profiles
SELECT
    origin_country,
    count(*) AS arrivals,
    count(p.state_code) AS profiled,
    avg(median_age) AS median_age,
    avg(percentage_foreign_born) AS percentage_foreign_born,
    avg(COLUMNS(['percentage_veterans', 'afroamerican', 'asian', 'latino', 'native', 'white']))
FROM usable_arrivals a
LEFT JOIN mean_state_profiles p ON p.state_code = a.state_code
GROUP BY origin_country
