-- Continuous periods of overlapping stays. A period opens on a day that no earlier stay covers.
-- uses: typed_arrivals
WITH stays AS (
    SELECT DISTINCT admnum, arrival_date, departure_date
    FROM typed_arrivals
    WHERE admnum <> 0 AND departure_date >= arrival_date
), openings AS (
    SELECT DISTINCT admnum, arrival_date AS start_date
    FROM stays s
    WHERE NOT EXISTS (
        FROM stays WHERE admnum = s.admnum AND arrival_date < s.arrival_date AND departure_date >= s.arrival_date
    )
)
SELECT s.admnum, start_date, max(departure_date) AS end_date, (max(departure_date) - start_date)::INTEGER AS nights,
       count(*) AS stays
FROM stays s
ASOF JOIN openings o ON o.admnum = s.admnum AND o.start_date <= s.arrival_date
GROUP BY s.admnum, start_date
