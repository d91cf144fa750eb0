-- The ten cities of entry with the most arrivals.
-- uses: usable_arrivals
SELECT
    row_number() OVER (ORDER BY count(*) DESC, city)::INTEGER AS position,
    city,
    count(*) AS arrivals,
    count(DISTINCT port_code) AS ports,
    100 * count(*) / sum(count(*)) OVER () AS percentage
FROM usable_arrivals
JOIN (SELECT port_code, trim(city, ' ') AS city FROM port_codes) USING (port_code)
GROUP BY city
QUALIFY position <= 10
