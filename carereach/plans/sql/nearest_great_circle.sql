SELECT objectid, 2 * 6371.0088 * asin(sqrt(haversine)) AS sphere_km, dist_km AS planar_km
FROM (
    SELECT objectid,
        min(sin(radians(s.latitud - f.latitud) / 2) ^ 2
            + cos(radians(s.latitud)) * cos(radians(f.latitud)) * sin(radians(s.longitud - f.longitud) / 2) ^ 2
        ) AS haversine
    FROM clean_settlements s LEFT JOIN clean_facilities f ON true
    WHERE s.longitud BETWEEN -180 AND 180 AND s.latitud BETWEEN -90 AND 90
    GROUP BY objectid)
LEFT JOIN nearest_facility USING (objectid)
