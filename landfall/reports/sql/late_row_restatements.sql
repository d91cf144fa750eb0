-- Timely and late rows per month and state.
-- uses: usable_arrivals
SELECT
    year, month, state_code,
    count(*) FILTER (delay <= 0) AS first_count,
    count(*) FILTER (delay > 0) AS late_count,
    count(*) AS final_count,
    coalesce(max(delay) FILTER (delay > 0), 0) AS max_delay,
    100 * late_count / nullif(first_count, 0) AS increase_pct
FROM (SELECT *, 12 * (2016 - year::BIGINT) + file_month - month AS delay FROM usable_arrivals)
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
GROUP BY year, month, state_code
