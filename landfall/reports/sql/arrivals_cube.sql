-- Arrivals and distinct origins for every subset of four dimensions.
-- uses: usable_arrivals
SELECT
    grouping(month, state_code, visa_code, mode_code)::INTEGER AS level,
    month, state_code, visa_code, mode_code,
    count(*) AS arrivals,
    count(DISTINCT origin_code) AS origins
FROM usable_arrivals
GROUP BY CUBE (month, state_code, visa_code, mode_code)
HAVING count(*) > 0
