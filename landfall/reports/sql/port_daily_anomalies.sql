-- Days on which a port's traffic was far from that of the four weeks before.
-- uses: usable_arrivals
WITH days AS (
    SELECT port_code, day, coalesce(n, 0) AS arrivals
    FROM (SELECT port_code, DATE '2016-01-01' + unnest(range(366))::INTEGER AS day FROM port_codes)
    LEFT JOIN (SELECT port_code, arrival_date AS day, count(*) AS n FROM usable_arrivals GROUP BY ALL)
    USING (port_code, day)
), compared AS (
    SELECT *, avg(arrivals) OVER weeks_before AS baseline, greatest(stddev_pop(arrivals) OVER weeks_before, 1) AS spread
    FROM days
    WINDOW weeks_before AS (PARTITION BY port_code ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, (arrivals - baseline) / spread AS score
FROM compared
WHERE day >= DATE '2016-01-29' AND round(score, 9) NOT BETWEEN -3 AND 3
