SELECT codigo_unico, month_start, ubigeo, n_rows, visits, patients
FROM (
    SELECT codigo_unico, month_start, count(*) AS n_rows, sum(visits) AS visits, sum(patients) AS patients
    FROM dated_reports GROUP BY ALL)
LEFT JOIN (
    SELECT codigo_unico, month_start, ubigeo FROM dated_reports WHERE ubigeo IS NOT NULL
    GROUP BY codigo_unico, month_start, ubigeo
    QUALIFY row_number() OVER (PARTITION BY codigo_unico, month_start ORDER BY count(*) DESC, ubigeo) = 1
) USING (codigo_unico, month_start)
