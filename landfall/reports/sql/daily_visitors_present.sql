-- Visitors who came, left and stayed the night, per state and day.
-- uses: usable_arrivals
WITH stays AS (
    SELECT state_code, arrival_date, departure_date
    FROM usable_arrivals
    WHERE arrival_date IS NOT NULL AND (departure_date IS NULL OR departure_date >= arrival_date)
)
SELECT
    state_code,
    day,
    count(*) FILTER (arrival_date = day) AS arrived,
    count(*) FILTER (departure_date = day) AS departed,
    count(*) FILTER (arrival_date <= day AND departure_date > day) AS present,
    count(*) FILTER (arrival_date <= day AND departure_date IS NULL) AS unmatched
FROM (SELECT state_code, DATE '2016-01-01' + unnest(range(366))::INTEGER AS day FROM state_codes)
LEFT JOIN stays USING (state_code)
GROUP BY ALL
