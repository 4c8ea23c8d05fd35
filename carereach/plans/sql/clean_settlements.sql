SELECT DISTINCT objectid, nom_poblad,
    CASE WHEN isfinite(geometry.lon) THEN geometry.lon END AS longitud,
    CASE WHEN isfinite(geometry.lat) THEN geometry.lat END AS latitud,
    as_population(pob_censo) AS poblacion
FROM settlements
