-- The records that the cleaning keeps, with the label of their origin.
-- uses: typed_arrivals
SELECT a.*, c.country AS origin_country
FROM typed_arrivals a
LEFT JOIN country_codes c ON c.country_code = a.origin_code::VARCHAR
WHERE origin_code IS NOT NULL
  AND i94addr IN (SELECT state_code FROM state_codes)
  AND i94port IN (SELECT port_code FROM port_codes)
