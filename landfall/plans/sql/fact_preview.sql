-- The first twenty rows of the ordered fact table, with its size.
-- uses: fact_table
SELECT
    row_number() OVER (
        ORDER BY year NULLS FIRST, month NULLS FIRST, origin_country NULLS FIRST, state NULLS FIRST,
                 airport_name NULLS FIRST, number_immigrants
    )::INTEGER AS position,
    year, month, origin_country, state, airport_name, number_immigrants,
    count(*) OVER () AS total_rows
FROM fact_table
QUALIFY position <= 20
