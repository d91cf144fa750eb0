-- The Kaplan-Meier curve of each visa category.
-- uses: usable_arrivals
WITH stays AS (
    SELECT
        visa_code,
        coalesce(departure_date <= DATE '2017-03-31', false) AS ended,
        (if(ended, departure_date, DATE '2017-03-31') - arrival_date)::INTEGER AS days
    FROM usable_arrivals
    WHERE visa_code IN (1, 2, 3) AND arrival_date <= DATE '2017-03-31'
      AND (departure_date IS NULL OR departure_date >= arrival_date)
), steps AS (
    SELECT visa_code, days, (SELECT count(*) FROM stays WHERE visa_code = e.visa_code AND days >= e.days) AS at_risk,
           departed
    FROM (SELECT visa_code, days, count(*) AS departed FROM stays WHERE ended GROUP BY ALL) e
)
SELECT *, product(1 - departed / at_risk) OVER (PARTITION BY visa_code ORDER BY days) AS still_present
FROM steps
