-- Arrivals per state, age band and gender.
-- uses: usable_arrivals
SELECT
    state_code,
    CASE WHEN stated_age BETWEEN 0 AND 120 THEN least(stated_age // 10 * 10, 90) END AS age_band,
    count(*) FILTER (gender = 'M') AS male,
    count(*) FILTER (gender = 'F') AS female,
    count(*) FILTER (gender IS NULL OR gender NOT IN ('M', 'F')) AS other,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY state_code) AS percentage
FROM usable_arrivals
GROUP BY 1, 2
