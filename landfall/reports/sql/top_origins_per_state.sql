-- The five leading origins of each state.
-- uses: usable_arrivals
SELECT
    state_code,
    origin_country,
    rank() OVER (PARTITION BY state_code ORDER BY arrivals DESC)::INTEGER AS origin_rank,
    arrivals,
    100 * arrivals / total AS percentage
FROM (SELECT state_code, origin_country, count(*) AS arrivals FROM usable_arrivals GROUP BY ALL)
JOIN (SELECT state_code, count(*) AS total FROM usable_arrivals GROUP BY ALL) USING (state_code)
WHERE origin_country IS NOT NULL
QUALIFY origin_rank <= 5
