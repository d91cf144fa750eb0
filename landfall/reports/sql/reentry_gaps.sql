-- Each re-entry beside the entry before it.
-- uses: latest_records
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY admnum ORDER BY arrival_date)::INTEGER AS entry_number FROM latest_records
)
SELECT
    this.admnum, this.arrival_date, this.entry_number, this.port_code,
    prior.port_code AS previous_port_code,
    (this.arrival_date - prior.arrival_date)::INTEGER AS days_since_previous,
    (this.arrival_date - prior.departure_date)::INTEGER AS days_abroad
FROM numbered this
JOIN numbered prior ON prior.admnum = this.admnum AND prior.entry_number + 1 = this.entry_number
