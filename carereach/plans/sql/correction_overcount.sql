SELECT ubigeo, count(*) FILTER (age = 1) AS n_cells, count(*) FILTER (age = 2) AS n_corrected,
    coalesce(sum(visits) FILTER (age = 1), 0) AS corrected_visits, coalesce(sum(visits) FILTER (age > 1),
    0) AS overcount
FROM (
    SELECT *, row_number() OVER (PARTITION BY codigo_unico, month_start, sexo, edad, ubigeo
                                 ORDER BY reported_at DESC NULLS LAST, visits DESC NULLS LAST) AS age
    FROM dated_reports WHERE file_year = '2024' AND ubigeo IS NOT NULL)
GROUP BY ubigeo
