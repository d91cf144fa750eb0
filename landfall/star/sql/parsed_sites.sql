-- Every landing site with its numbers and codes parsed.
SELECT
    * EXCLUDE (numbers),
    numbers[1] AS elevation,
    numbers[2] AS longitude,
    numbers[3] AS latitude,
    coalesce(len(string_split(coordinates, ',')) = 2 AND numbers[2] + numbers[3] IS NOT NULL, false) AS two_numbers,
    nullif(string_split(iso_region, '-')[-1], '') AS state_code,
    nullif(local_code, '') AS city_code
FROM (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END
            FOR text IN [elevation_ft, string_split(coordinates, ',')[1], string_split(coordinates, ',')[-1]]
        ] AS numbers
    FROM airport_codes
)
