SELECT row_no, fid, f.ubigeo, d.ubigeo AS polygon_ubigeo
FROM clean_facilities f
LEFT JOIN covering(clean_facilities, district_edges) USING (longitud, latitud)
LEFT JOIN clean_districts d USING (fid)
