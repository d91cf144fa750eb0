-- One profile per state code.
-- uses: demographics_dimension
SELECT state_code, avg(COLUMNS(* EXCLUDE (state, state_code)))
FROM demographics_dimension
GROUP BY state_code
