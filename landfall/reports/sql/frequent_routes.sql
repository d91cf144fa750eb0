-- The routes that carry at least one in 500 arrivals.
-- uses: usable_arrivals
SELECT origin_code, port_code, state_code, count(*) AS estimated_arrivals,
       sum(count(*)) OVER ()::BIGINT AS total_arrivals
FROM usable_arrivals
GROUP BY origin_code, port_code, state_code
QUALIFY 500 * estimated_arrivals >= total_arrivals
