-- One row per city, with the greatest of each reported figure.
SELECT
    city,
    state_code,
    max(total_population) AS population,
    max(median_age) FILTER (isfinite(median_age)) AS median_age,
    max(number_of_veterans) AS veterans,
    max(foreign_born) AS foreign_born,
    coalesce(max(if(race = 'Black or African-American', race_count, NULL)), 0) AS afroamerican,
    coalesce(max(if(race = 'Asian', race_count, NULL)), 0) AS asian,
    coalesce(max(if(race = 'Hispanic or Latino', race_count, NULL)), 0) AS latino,
    coalesce(max(if(race = 'American Indian and Alaska Native', race_count, NULL)), 0) AS native,
    coalesce(max(if(race = 'White', race_count, NULL)), 0) AS white
FROM city_demographics
WHERE city IS NOT NULL AND state_code IS NOT NULL
GROUP BY ALL
