SELECT file_name, line_no, filled['código_único'] AS codigo_unico, filled['nombre_del_establecimiento'] AS nombre,
    filled['categoría'] AS categoria, filled['ubigeo'] AS ubigeo, filled['dirección'] AS direccion,
    filled['norte'] AS norte, filled['este'] AS este, filled['n_camas'] AS camas
FROM delivered_register
