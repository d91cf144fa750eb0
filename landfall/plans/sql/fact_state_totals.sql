-- The fact's total per state.
-- uses: fact_table
SELECT state_code, state, sum(number_immigrants)::BIGINT AS sum_immigrants, sum(number_immigrants) = 0 AS is_zero
FROM fact_table
GROUP BY ALL
