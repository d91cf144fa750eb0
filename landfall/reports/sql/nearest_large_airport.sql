-- The nearest large airport of every other airport, found by trying them all.
-- uses: airports_dimension
WITH placed AS (
    SELECT ident, type, state_code, radians(x_coordinate) AS lon, radians(y_coordinate) AS lat
    FROM airports_dimension
    WHERE abs(x_coordinate) <= 180 AND abs(y_coordinate) <= 90 AND NOT (x_coordinate = 0 AND y_coordinate = 0)
)
SELECT
    a.ident,
    hub.ident AS hub_ident,
    CASE WHEN hub.lat IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
        sin((hub.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(hub.lat) * sin((hub.lon - a.lon) / 2) ** 2
    ))) END AS distance_km,
    coalesce(a.state_code = hub.state_code, false) AS same_state
FROM placed a
LEFT JOIN placed hub ON hub.type = 'large_airport'
WHERE a.type <> 'large_airport'
QUALIFY row_number() OVER (PARTITION BY a.ident ORDER BY round(distance_km, 6), hub.ident) = 1
