-- Arrivals per gender value.
-- uses: usable_arrivals
SELECT
    gender,
    count(*) AS arrivals,
    100 * count(*) / sum(count(*)) OVER () AS percentage,
    100 * nullif(count(gender), 0) / sum(count(gender)) OVER () AS percentage_of_reported
FROM usable_arrivals
GROUP BY gender
