-- Arrivals per month and state in the dimension and in the fact.
-- uses: arrivals_dimension, fact_table
SELECT year, month, state_code, state, number_immigrants, sum_immigrants, number_immigrants > sum_immigrants AS lost
FROM (SELECT year, month, state_code, state, count(*) AS number_immigrants FROM arrivals_dimension GROUP BY ALL)
JOIN (SELECT year, month, state_code, sum(number_immigrants)::BIGINT AS sum_immigrants FROM fact_table GROUP BY ALL)
USING (year, month, state_code)
