-- Arrivals per visa category and class of admission.
-- uses: usable_arrivals
SELECT
    visa_category,
    visatype,
    count(*) AS arrivals,
    100 * count(*) / sum(count(*)) OVER () AS percentage,
    100 * sum(count(*)) OVER (PARTITION BY visa_category) / sum(count(*)) OVER () AS category_percentage
FROM (SELECT MAP {1: 'Business', 2: 'Pleasure', 3: 'Student'}[visa_code] AS visa_category, * FROM usable_arrivals)
GROUP BY visa_category, visatype
