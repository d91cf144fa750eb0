-- Every lookup entry with its uses and the flaws of its label.
-- uses: typed_arrivals
WITH entries AS (
    SELECT 'state' AS lookup, state_code AS code, state_name AS label,
           (SELECT count(*) FROM i94_arrivals WHERE i94addr = s.state_code) AS uses
    FROM state_codes s
    UNION ALL
    SELECT 'port', port_code, city, (SELECT count(*) FROM i94_arrivals WHERE i94port = p.port_code)
    FROM port_codes p
    UNION ALL
    SELECT 'country', country_code, country,
           (SELECT count(*) FROM typed_arrivals WHERE origin_code::VARCHAR = c.country_code)
           + (SELECT count(*) FROM typed_arrivals WHERE citizenship_code::VARCHAR = c.country_code)
    FROM country_codes c
)
SELECT *, label LIKE ' %' OR label LIKE '% ' AS padded,
       count(*) OVER (PARTITION BY lookup, trim(label, ' ')) AS codes_with_label
FROM entries
