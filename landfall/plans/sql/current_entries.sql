-- The latest record of each entry, and how many different records the entry has had.
-- uses: typed_arrivals, latest_records
SELECT admnum, arrival_date, file_month, id, port_code, state_code, departure_date, versions
FROM latest_records
JOIN (SELECT admnum, arrival_date, count(DISTINCT (file_month, cicid)) AS versions FROM typed_arrivals GROUP BY ALL)
USING (admnum, arrival_date)
