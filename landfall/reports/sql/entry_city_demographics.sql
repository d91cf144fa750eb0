-- Each port beside the largest city of its name.
-- uses: usable_arrivals, cities
SELECT
    p.port_code,
    (SELECT count(*) FROM usable_arrivals WHERE port_code = p.port_code) AS arrivals,
    count(c.city) OVER (PARTITION BY p.port_code) AS candidates,
    c.city,
    c.state_code,
    c.population,
    if(c.population > 0, 100 * c.foreign_born::DOUBLE / c.population, NULL) AS foreign_born_pct
FROM port_codes p
LEFT JOIN cities c ON upper(trim(c.city, ' ')) = upper(trim(p.city, ' '))
QUALIFY row_number() OVER (PARTITION BY p.port_code ORDER BY c.population DESC NULLS LAST, c.state_code, c.city) = 1
