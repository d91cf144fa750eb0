-- What became of the visitors who were due to leave, per origin and class of admission.
-- uses: usable_arrivals
SELECT
    origin_country,
    visatype,
    count(*) AS due,
    count(*) FILTER (outcome = 'in time') AS left_in_time,
    count(*) FILTER (outcome = 'late') AS left_late,
    count(*) FILTER (outcome = 'unknown') AS no_departure,
    100 * (left_late + no_departure) / due AS overstay_pct,
    avg(departure_date - allowed_until) FILTER (outcome = 'late') AS mean_days_late
FROM (
    SELECT
        *,
        CASE WHEN departure_date IS NULL OR departure_date > DATE '2017-03-31' THEN 'unknown'
             WHEN departure_date > allowed_until THEN 'late'
             ELSE 'in time' END AS outcome
    FROM usable_arrivals
    WHERE allowed_until < DATE '2017-03-31'
)
GROUP BY origin_country, visatype
