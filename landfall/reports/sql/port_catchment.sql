-- How concentrated each port's destinations are.
-- uses: usable_arrivals
WITH ranked AS (
    SELECT
        port_code,
        state_code,
        count(*) AS n,
        sum(count(*)) OVER (PARTITION BY port_code) AS total,
        row_number() OVER largest_first AS place,
        sum(count(*)) OVER largest_first AS so_far
    FROM usable_arrivals
    GROUP BY port_code, state_code
    WINDOW largest_first AS (PARTITION BY port_code ORDER BY count(*) DESC, state_code)
)
SELECT
    port_code,
    sum(n)::BIGINT AS arrivals,
    count(*) AS states,
    min(state_code) FILTER (place = 1) AS top_state_code,
    max(100 * n / total) AS top_state_pct,
    sum((n / total) ** 2) AS concentration,
    min(place) FILTER (100 * so_far >= 80 * total)::INTEGER AS states_for_80
FROM ranked
GROUP BY port_code
