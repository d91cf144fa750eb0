-- Mean plausible age per origin and overall.
-- uses: usable_arrivals
SELECT
    grouping(origin_country) = 1 AS is_total,
    origin_country,
    count(*) AS arrivals,
    count(*) FILTER (stated_age BETWEEN 0 AND 120) AS with_age,
    avg(stated_age) FILTER (stated_age BETWEEN 0 AND 120) AS average_age
FROM usable_arrivals
GROUP BY ROLLUP (origin_country)
