-- The versions of the home airports over two editions of the airport file.
WITH both_files AS (
    SELECT 1 AS edition, * FROM airport_codes UNION ALL BY NAME SELECT 2 AS edition, * FROM airport_codes_next
),
parsed AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END
            FOR text IN [elevation_ft, string_split(coordinates, ',')[1], string_split(coordinates, ',')[-1]]
        ] AS numbers
    FROM both_files
    WHERE iso_country = 'US' AND type IN ('small_airport', 'medium_airport', 'large_airport')
),
versions AS (
    SELECT
        nullif(ident, '') AS ident, min(edition) AS valid_from, nullif(max(edition) + 1, 3) AS valid_to,
        type, nullif(name, '') AS name, numbers[1] AS elevation_ft, iso_country AS country,
        nullif(string_split(iso_region, '-')[-1], '') AS state_code, nullif(local_code, '') AS city_code,
        nullif(municipality, '') AS municipality, numbers[2] AS x_coordinate, numbers[3] AS y_coordinate
    FROM parsed
    GROUP BY ALL
)
SELECT
    ident, valid_from, valid_to,
    CASE WHEN valid_to = 2 THEN if(count(*) OVER (PARTITION BY ident) = 2, 'changed', 'removed') END AS end_reason,
    * EXCLUDE (ident, valid_from, valid_to)
FROM versions
