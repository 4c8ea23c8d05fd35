SELECT objectid, fid, ubigeo, dist_km AS dist_nearest_km
FROM settlement_districts LEFT JOIN nearest_facility USING (objectid)
