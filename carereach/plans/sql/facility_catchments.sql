SELECT row_no, f.ubigeo, count(n.objectid) AS n_settlements, coalesce(sum(n.people), 0)::BIGINT AS people,
    coalesce(sum(n.people) FILTER (g.objectid IS NULL), 0)::BIGINT AS outside_people,
    avg(dist_km) AS mean_dist_km, max(dist_km) AS max_dist_km
FROM clean_facilities f
LEFT JOIN nearest_facility n ON facility_row_no = row_no
LEFT JOIN (SELECT DISTINCT objectid, ubigeo FROM geo_layers) g ON g.objectid = n.objectid AND g.ubigeo = f.ubigeo
GROUP BY ALL
