-- The dashboard table after the four runs that close the year.
-- uses: usable_arrivals
SELECT
    arrival_date,
    state_code,
    count(*) AS arrivals,
    count(*) FILTER (visa_code = 1) AS business,
    count(*) FILTER (visa_code = 2) AS pleasure,
    count(*) FILTER (visa_code = 3) AS student,
    max(filed_date) AS last_filed,
    max(CASE WHEN filed_date > DATE '2016-12-30' THEN 4
             WHEN filed_date = DATE '2016-12-30' THEN 3
             WHEN filed_date = DATE '2016-12-29' THEN 2
             ELSE 1 END) AS last_run
FROM usable_arrivals
WHERE arrival_date IS NOT NULL
GROUP BY ALL
