SELECT row_number() OVER () AS row_no, as_code(filled['ubigeo']) AS ubigeo,
    as_number(filled['norte']) AS longitud, as_number(filled['este']) AS latitud
FROM (SELECT DISTINCT filled FROM delivered_register)
WHERE in_country(longitud, latitud)
