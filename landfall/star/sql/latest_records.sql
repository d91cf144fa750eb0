-- The last filed record of each entry.
-- uses: typed_arrivals
SELECT *
FROM typed_arrivals
WHERE admnum <> 0 AND arrival_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY admnum, arrival_date ORDER BY file_month DESC, cicid DESC) = 1
