-- The three flights with the most arrivals at each port.
-- uses: usable_arrivals
WITH flown AS (
    SELECT port_code, upper(trim(airline, ' ')) AS airline, ltrim(upper(trim(fltno, ' ')), '0') AS flight_number,
           arrival_date
    FROM usable_arrivals
    WHERE mode_code = 1
), counted AS (
    SELECT *, count(arrival_date) OVER (PARTITION BY port_code, airline, flight_number, arrival_date) AS that_day
    FROM flown
    WHERE airline <> '' AND flight_number <> ''
)
SELECT
    port_code,
    row_number() OVER (PARTITION BY port_code ORDER BY count(*) DESC, airline, flight_number)::INTEGER AS position,
    airline,
    flight_number,
    count(*) AS arrivals,
    count(DISTINCT arrival_date) AS active_days,
    max(that_day) AS peak_day_arrivals
FROM counted
GROUP BY port_code, airline, flight_number
QUALIFY position <= 3
