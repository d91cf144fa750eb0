-- Race shares and rank by size of every city.
-- uses: cities
SELECT
    city, state_code, population,
    if(population > 0, 100 * afroamerican::DOUBLE / population, NULL) AS afroamerican,
    if(population > 0, 100 * asian::DOUBLE / population, NULL) AS asian,
    if(population > 0, 100 * latino::DOUBLE / population, NULL) AS latino,
    if(population > 0, 100 * native::DOUBLE / population, NULL) AS native,
    if(population > 0, 100 * white::DOUBLE / population, NULL) AS white,
    if(population IS NULL, NULL, rank() OVER (PARTITION BY state_code ORDER BY population DESC NULLS LAST))::INTEGER
        AS size_rank
FROM cities
