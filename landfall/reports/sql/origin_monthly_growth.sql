-- Each origin's twelve months with growth, running total and rank.
-- uses: usable_arrivals
WITH counts AS (
    SELECT origin_country, year, month, year::BIGINT * 12 + month AS period, count(*) AS n
    FROM usable_arrivals
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY ALL
), months AS (
    SELECT origin_country, year, unnest(range(1, 13))::INTEGER AS month
    FROM (SELECT DISTINCT origin_country, year FROM counts)
), filled AS (
    SELECT m.*, coalesce(this.n, 0) AS arrivals, prior.n AS previous
    FROM months m
    LEFT JOIN counts this
        ON this.origin_country IS NOT DISTINCT FROM m.origin_country AND this.period = m.year::BIGINT * 12 + m.month
    LEFT JOIN counts prior
        ON prior.origin_country IS NOT DISTINCT FROM m.origin_country
        AND prior.period = m.year::BIGINT * 12 + m.month - 1
)
SELECT
    origin_country, year, month, arrivals,
    100 * (arrivals - previous) / previous AS growth_pct,
    sum(arrivals) OVER (PARTITION BY origin_country, year ORDER BY month)::BIGINT AS year_to_date,
    (SELECT 1 + count(*) FROM counts WHERE year = f.year AND month = f.month AND n > f.arrivals)::INTEGER AS month_rank
FROM filled f
