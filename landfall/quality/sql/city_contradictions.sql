-- Contradictions and gaps among the rows of each city.
SELECT
    city,
    state_code,
    count(*) AS row_count,
    count(DISTINCT race) AS races,
    count(race) <> count(DISTINCT race) AS repeated_race,
    count(DISTINCT total_population) > 1 AS totals_differ,
    count(*) FILTER (male_population::HUGEINT + female_population <> total_population) > 0 AS sexes_mismatch,
    count(*) FILTER (
        race_count > total_population OR number_of_veterans > total_population OR foreign_born > total_population
    ) > 0 AS part_exceeds_total,
    count(*) > count(*) FILTER (
        city || state || state_code || race IS NOT NULL AND isfinite(median_age)
        AND male_population::HUGEINT + female_population + total_population + number_of_veterans + foreign_born
            + race_count IS NOT NULL
    ) AS has_nulls
FROM city_demographics
GROUP BY ALL
