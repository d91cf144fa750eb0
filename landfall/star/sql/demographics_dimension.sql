-- Median age and population shares per state.
-- uses: state_race_totals
SELECT
    state,
    state_code,
    max(age) AS median_age,
    100 * male / total AS percentage_male,
    100 * female / total AS percentage_female,
    100 * veterans / total AS percentage_veterans,
    100 * born_abroad / total AS percentage_foreign_born,
    sum(if(race = 'Afroamerican', 100 * residents / total, 0)) AS afroamerican,
    sum(if(race = 'Asian', 100 * residents / total, 0)) AS asian,
    sum(if(race = 'Latino', 100 * residents / total, 0)) AS latino,
    sum(if(race = 'Native', 100 * residents / total, 0)) AS native,
    sum(if(race = 'White', 100 * residents / total, 0)) AS white
FROM state_race_totals
WHERE age IS NOT NULL AND total <> 0
GROUP BY 1, 2, round(age, 9), 4, 5, 6, 7
