SELECT file_name, line_no, file_year, filled['codigo_unico'] AS codigo_unico, filled['ubigeo'] AS ubigeo,
    filled['mes'] AS mes, filled['razon_soc'] AS razon_soc, filled['sexo'] AS sexo, filled['edad'] AS edad,
    filled['nro_total_atenciones'] AS nro_total_atenciones, filled['nro_total_atendidos'] AS nro_total_atendidos,
    cardinality(filled)::INTEGER AS n_filled
FROM delivered_activity
