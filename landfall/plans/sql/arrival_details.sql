-- Every raw arrival in readable form.
-- uses: typed_arrivals
SELECT
    id, file_month, arrival_date, departure_date,
    if(departure_date >= arrival_date, departure_date - arrival_date, NULL)::INTEGER AS stay_days,
    filed_date, allowed_until,
    MAP {1: 'Air', 2: 'Sea', 3: 'Land', 9: 'Not reported'}[mode_code] AS travel_mode,
    MAP {1: 'Business', 2: 'Pleasure', 3: 'Student'}[visa_code] AS visa_category,
    (SELECT country FROM country_codes WHERE country_code = citizenship_code::VARCHAR) AS citizenship,
    (SELECT country FROM country_codes WHERE country_code = origin_code::VARCHAR) AS origin_country,
    if(stated_age BETWEEN 0 AND 120, stated_age, NULL) AS age,
    gender,
    CASE WHEN i94addr IS NULL THEN NULL
         WHEN i94addr IN (SELECT state_code FROM state_codes) THEN i94addr
         ELSE '99' END AS state_code
FROM typed_arrivals
