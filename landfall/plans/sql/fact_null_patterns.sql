-- Fact rows per combination of nulls in the identifying columns.
-- uses: fact_table
SELECT
    year IS NULL AS year_is_null, month IS NULL AS month_is_null, origin_country IS NULL AS origin_country_is_null,
    state_code IS NULL AS state_code_is_null, state IS NULL AS state_is_null, count(*) AS fact_rows
FROM fact_table
GROUP BY ALL
