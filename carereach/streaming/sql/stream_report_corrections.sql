SELECT DISTINCT ON (codigo_unico, month_start, sexo, edad) codigo_unico, month_start, sexo, edad, reported_at, visits
FROM dated_reports
ORDER BY reported_at DESC NULLS LAST, visits DESC NULLS LAST
