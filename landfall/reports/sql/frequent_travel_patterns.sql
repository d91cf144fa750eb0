-- Combinations of six fields that half a percent of the arrivals share.
-- uses: usable_arrivals
SELECT
    origin_code, port_code, state_code, visatype, mode_code, gender,
    (6 - bit_count(grouping(origin_code, port_code, state_code, visatype, mode_code, gender)))::INTEGER AS fields,
    count(*) AS arrivals,
    100 * count(*) / (SELECT count(*) FROM usable_arrivals) AS support_pct
FROM usable_arrivals
GROUP BY CUBE (origin_code, port_code, state_code, visatype, mode_code, gender)
HAVING 200 * count(*) >= (SELECT count(*) FROM usable_arrivals)
   AND fields > 0
   AND fields = list_count([origin_code::VARCHAR, port_code, state_code, visatype, mode_code::VARCHAR, gender])
