SELECT row_no, codigo_unico, nombre, categoria, as_code(ubigeo) AS ubigeo,
    as_number(norte) AS longitud, as_number(este) AS latitud
FROM (SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM facilities GROUP BY ALL)
