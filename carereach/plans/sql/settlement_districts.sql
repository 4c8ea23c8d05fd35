SELECT objectid, fid, ubigeo
FROM clean_settlements
LEFT JOIN covering(clean_settlements, district_edges) USING (longitud, latitud)
LEFT JOIN clean_districts USING (fid)
WHERE longitud IS NOT NULL AND latitud IS NOT NULL
