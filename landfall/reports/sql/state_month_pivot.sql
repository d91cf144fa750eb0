-- Arrivals per year and state, one column per month.
-- uses: usable_arrivals
SELECT
    year, state_code, state_name AS state,
    count(*) FILTER (month = 1) AS m01, count(*) FILTER (month = 2) AS m02, count(*) FILTER (month = 3) AS m03,
    count(*) FILTER (month = 4) AS m04, count(*) FILTER (month = 5) AS m05, count(*) FILTER (month = 6) AS m06,
    count(*) FILTER (month = 7) AS m07, count(*) FILTER (month = 8) AS m08, count(*) FILTER (month = 9) AS m09,
    count(*) FILTER (month = 10) AS m10, count(*) FILTER (month = 11) AS m11, count(*) FILTER (month = 12) AS m12,
    count(*) FILTER (month IS NULL OR month NOT BETWEEN 1 AND 12) AS other_month,
    count(*) AS total,
    first(month ORDER BY in_month DESC, month) FILTER (month BETWEEN 1 AND 12) AS peak_month
FROM (SELECT *, count(*) OVER (PARTITION BY year, state_code, month) AS in_month FROM usable_arrivals)
JOIN state_codes USING (state_code)
GROUP BY ALL
