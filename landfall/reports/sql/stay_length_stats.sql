-- Lengths of completed stays per origin and visa category.
-- uses: usable_arrivals
WITH groups AS (
    SELECT
        origin_country, visa_code, count(*) AS arrivals,
        coalesce(list_sort(list((departure_date - arrival_date)::INTEGER) FILTER (departure_date >= arrival_date)), [])
            AS lengths
    FROM usable_arrivals
    GROUP BY ALL
)
SELECT
    origin_country, visa_code, arrivals,
    len(lengths) AS completed,
    list_avg(lengths) AS mean_days,
    lengths[(len(lengths) + 1) // 2] AS median_days,
    lengths[(9 * len(lengths) + 9) // 10] AS p90_days,
    lengths[-1] AS max_days
FROM groups
