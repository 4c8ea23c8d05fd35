SELECT file_year, level, area, count(DISTINCT codigo_unico) AS n_facilities, coalesce(sum(n), 0) AS visits,
    coalesce(sum(n) FILTER (upper(trim(sexo, ' ')) = 'F'), 0) AS visits_female,
    coalesce(sum(n) FILTER (upper(trim(sexo, ' ')) = 'M'), 0) AS visits_male,
    coalesce(sum(n) FILTER (trim(edad, ' ') = '00-11'), 0) AS visits_child,
    coalesce(sum(n) FILTER (trim(edad, ' ') = '60'), 0) AS visits_older
FROM (
    SELECT *, visits AS n, unnest(['district', 'province', 'region', 'country']) AS level,
        unnest([ubigeo, ubigeo[:4], ubigeo[:2], 'all']) AS area
    FROM clean_activity WHERE regexp_full_match(ubigeo, '[0-9]{6}'))
GROUP BY ALL
