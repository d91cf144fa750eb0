-- Population counts and mean age per state and race; listed states take the maximum over their races.
WITH groups AS (
    SELECT
        state,
        state_code,
        CASE race WHEN 'American Indian and Alaska Native' THEN 'Native'
                  WHEN 'Black or African-American' THEN 'Afroamerican'
                  WHEN 'Hispanic or Latino' THEN 'Latino'
                  ELSE race END AS race,
        avg(median_age) FILTER (isfinite(median_age)) AS age,
        coalesce(sum(total_population), 0) AS total,
        coalesce(sum(male_population), 0) AS male,
        coalesce(sum(female_population), 0) AS female,
        coalesce(sum(number_of_veterans), 0) AS veterans,
        coalesce(sum(foreign_born), 0) AS born_abroad,
        coalesce(sum(race_count), 0) AS residents
    FROM city_demographics
    WHERE state <> '' AND state_code <> '' AND race <> ''
    GROUP BY 1, 2, 3
)
SELECT
    own.state, own.state_code, own.race, own.residents,
    max(peer.age) AS age, max(peer.total) AS total, max(peer.male) AS male, max(peer.female) AS female,
    max(peer.veterans) AS veterans, max(peer.born_abroad) AS born_abroad
FROM groups own
JOIN groups peer USING (state_code)
WHERE state_code IN (SELECT state_code FROM state_codes) OR (peer.state = own.state AND peer.race = own.race)
GROUP BY ALL
