-- Actual against expected arrivals for every pair of origin and state.
-- uses: usable_arrivals
WITH counts AS (
    SELECT origin_country, state_code, count(*) AS n FROM usable_arrivals GROUP BY ALL
), pairs AS (
    SELECT origin_country, origin_total, unnest((SELECT list(DISTINCT state_code) FROM counts)) AS state_code
    FROM (SELECT origin_country, sum(n) AS origin_total FROM counts GROUP BY ALL)
)
SELECT
    p.origin_country,
    p.state_code,
    coalesce(n, 0) AS arrivals,
    origin_total * (SELECT sum(n) FROM counts WHERE state_code = p.state_code)
        / (SELECT sum(n) FROM counts) AS expected,
    coalesce(n, 0) * (SELECT sum(n) FROM counts)
        / (origin_total * (SELECT sum(n) FROM counts WHERE state_code = p.state_code)) AS lift,
    100 * coalesce(n, 0) / origin_total AS origin_share_pct
FROM pairs p
LEFT JOIN counts c ON c.state_code = p.state_code AND c.origin_country IS NOT DISTINCT FROM p.origin_country
