-- Arrivals per country of residence who are citizens of another.
-- uses: usable_arrivals
WITH origins AS (
    SELECT origin_code, origin_country, count(*) AS arrivals, count(citizenship_code) AS with_citizenship,
           count(*) FILTER (citizenship_code <> origin_code) AS other_citizens
    FROM usable_arrivals
    GROUP BY ALL
), leaders AS (
    SELECT origin_code, citizenship_code AS top_other_code
    FROM usable_arrivals
    WHERE citizenship_code <> origin_code
    GROUP BY origin_code, citizenship_code
    QUALIFY row_number() OVER (PARTITION BY origin_code ORDER BY count(*) DESC, citizenship_code) = 1
)
SELECT origins.*, 100 * other_citizens / nullif(with_citizenship, 0) AS other_pct, top_other_code,
       country AS top_other_country
FROM origins
LEFT JOIN leaders USING (origin_code)
LEFT JOIN country_codes ON country_code = top_other_code::VARCHAR
