-- Every arrival record with its numbers cut to whole ones and its dates decoded.
SELECT
    *,
    CASE WHEN abs(cicid) < 2 ** 63 THEN trunc(cicid)::BIGINT END AS id,
    CASE WHEN abs(i94yr) < 2 ** 31 THEN trunc(i94yr)::INTEGER END AS year,
    CASE WHEN abs(i94mon) < 2 ** 31 THEN trunc(i94mon)::INTEGER END AS month,
    CASE WHEN abs(i94res) < 2 ** 31 THEN trunc(i94res)::INTEGER END AS origin_code,
    CASE WHEN abs(i94cit) < 2 ** 31 THEN trunc(i94cit)::INTEGER END AS citizenship_code,
    CASE WHEN abs(i94mode) < 2 ** 31 THEN trunc(i94mode)::INTEGER END AS mode_code,
    CASE WHEN abs(i94visa) < 2 ** 31 THEN trunc(i94visa)::INTEGER END AS visa_code,
    CASE WHEN abs(i94bir) < 2 ** 31 THEN trunc(i94bir)::INTEGER END AS stated_age,
    CASE WHEN abs(biryear) < 2 ** 31 THEN trunc(biryear)::INTEGER END AS birth_year,
    i94port AS port_code,
    i94addr AS state_code,
    CASE WHEN trunc(arrdate) BETWEEN 0 AND 50000 THEN DATE '1960-01-01' + trunc(arrdate)::INTEGER END AS arrival_date,
    CASE WHEN trunc(depdate) BETWEEN 0 AND 50000 THEN DATE '1960-01-01' + trunc(depdate)::INTEGER END AS departure_date,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') AND dtadfile[1:4] BETWEEN '1900' AND '2099'
         THEN try_strptime(dtadfile, '%Y%m%d')::DATE END AS filed_date,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') AND dtaddto[5:8] BETWEEN '1900' AND '2099'
         THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS allowed_until
FROM i94_arrivals
