-- Exact quantiles of the length of stay per state.
-- uses: usable_arrivals
SELECT state_code, percentile, len(lengths) AS stays, lengths[(percentile * len(lengths) + 99) // 100] AS days
FROM (
    SELECT state_code, unnest([25, 50, 75, 90, 99]) AS percentile,
           list_sort(list((departure_date - arrival_date)::INTEGER)) AS lengths
    FROM usable_arrivals
    WHERE departure_date >= arrival_date
    GROUP BY state_code
)
