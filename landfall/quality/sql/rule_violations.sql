-- Checked and offending rows per file and rule.
-- uses: typed_arrivals
WITH verdicts AS (
    SELECT file_month, unnest([
        {rule: 'arrival_month', known: arrival_date IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL,
         broken: year(arrival_date) <> year OR month(arrival_date) <> month},
        {rule: 'departure_order', known: arrival_date IS NOT NULL AND departure_date IS NOT NULL,
         broken: departure_date < arrival_date},
        {rule: 'age_range', known: stated_age IS NOT NULL, broken: stated_age NOT BETWEEN 0 AND 120},
        {rule: 'birth_year', known: year IS NOT NULL AND birth_year IS NOT NULL AND stated_age IS NOT NULL,
         broken: year::BIGINT - birth_year - stated_age NOT BETWEEN 0 AND 1},
        {rule: 'mode_code', known: mode_code IS NOT NULL, broken: mode_code NOT IN (1, 2, 3, 9)},
        {rule: 'visa_code', known: visa_code IS NOT NULL, broken: visa_code NOT IN (1, 2, 3)},
        {rule: 'filing_date', known: dtadfile IS NOT NULL AND arrival_date IS NOT NULL,
         broken: filed_date IS NULL OR filed_date < arrival_date},
        {rule: 'match_flag', known: true, broken: (matflag IS NULL) <> (departure_date IS NULL)}
    ], recursive := true)
    FROM typed_arrivals
)
SELECT file_month, rule, count(*) FILTER (known) AS checked, count(*) FILTER (known AND broken) AS violations
FROM verdicts
GROUP BY ALL
