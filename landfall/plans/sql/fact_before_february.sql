-- The fact rows of the months before the second.
-- uses: fact_table
SELECT * FROM fact_table WHERE month < 2
