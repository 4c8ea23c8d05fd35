SELECT codigo_unico, row_no, nombre, categoria, as_code(ubigeo) AS ubigeo,
    CASE WHEN in_country(x, y) THEN x END AS longitud, CASE WHEN in_country(x, y) THEN y END AS latitud,
    as_count(camas) AS beds, count(*) OVER (PARTITION BY codigo_unico) AS n_rows
FROM (SELECT *, as_number(norte) AS x, as_number(este) AS y FROM facilities WHERE codigo_unico IS NOT NULL)
QUALIFY row_no = min(row_no) OVER (PARTITION BY codigo_unico)
