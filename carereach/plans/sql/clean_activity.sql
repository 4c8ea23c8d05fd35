SELECT codigo_unico, file_year, as_count(mes) AS mes, as_code(ubigeo) AS ubigeo, sexo, edad,
    as_count(nro_total_atenciones) AS visits, as_count(nro_total_atendidos) AS patients, reported_at
FROM (SELECT DISTINCT * FROM emergency_activity)
