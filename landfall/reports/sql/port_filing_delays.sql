-- Days from arrival to filing, per port.
-- uses: usable_arrivals
WITH ports AS (
    SELECT
        port_code, count(*) AS arrivals,
        coalesce(list_sort(list((filed_date - arrival_date)::INTEGER) FILTER (filed_date >= arrival_date)), [])
            AS delays
    FROM usable_arrivals
    GROUP BY ALL
)
SELECT
    port_code, arrivals, len(delays) AS with_delay, list_avg(delays) AS mean_days,
    delays[(50 * len(delays) + 99) // 100] AS p50_days,
    delays[(90 * len(delays) + 99) // 100] AS p90_days,
    delays[(99 * len(delays) + 99) // 100] AS p99_days
FROM ports
