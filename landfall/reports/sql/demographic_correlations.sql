-- Correlations of each profile measure with the states' arrivals.
-- uses: usable_arrivals, mean_state_profiles
WITH observations AS (
    SELECT measure, round(value, 9) AS x, (SELECT count(*) FROM usable_arrivals WHERE state_code = p.state_code) AS y
    FROM (UNPIVOT mean_state_profiles ON COLUMNS(* EXCLUDE (state_code)) INTO NAME measure VALUE value) p
    WHERE state_code IN (SELECT state_code FROM state_codes)
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY measure ORDER BY y) + (count(*) OVER (PARTITION BY measure, y) - 1) / 2 AS y_rank
    FROM observations
), measures AS (
    SELECT unnest([
        'median_age', 'percentage_male', 'percentage_female', 'percentage_veterans', 'percentage_foreign_born',
        'afroamerican', 'asian', 'latino', 'native', 'white'
    ]) AS measure
)
SELECT
    measure,
    count(x) AS states,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS pearson,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x_rank, y_rank), NULL) AS spearman
FROM measures
LEFT JOIN ranked USING (measure)
GROUP BY measure
