-- The five origins with the most similar routes, by cosine.
-- uses: usable_arrivals
WITH vectors AS (
    SELECT origin_code, port_code, state_code,
           count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY origin_code)) AS weight
    FROM usable_arrivals
    GROUP BY origin_code, port_code, state_code
), pairs AS (
    SELECT a.origin_code, b.origin_code AS other_code, sum(a.weight * b.weight) AS similarity, count(*) AS shared_routes
    FROM vectors a
    JOIN vectors b USING (port_code, state_code)
    WHERE a.origin_code <> b.origin_code
    GROUP BY ALL
)
SELECT
    origin_code,
    row_number() OVER (PARTITION BY origin_code ORDER BY round(similarity, 9) DESC, other_code)::INTEGER AS position,
    other_code, similarity, shared_routes
FROM pairs
QUALIFY position <= 5
