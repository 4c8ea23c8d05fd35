SELECT 'zone' AS kind, fid AS shape_id, * EXCLUDE (fid) FROM zone_edges
UNION ALL
SELECT 'district', * EXCLUDE (ubigeo) FROM district_edges
