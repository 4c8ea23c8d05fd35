SELECT feature_id, count(objectid) AS n_settlements, sum(greatest(poblacion, 0))::BIGINT AS people,
    first(objectid ORDER BY poblacion DESC, objectid) AS largest_objectid
FROM zone_shapes
LEFT JOIN (SELECT * FROM clean_settlements JOIN covering(clean_settlements, zone_edges) USING (longitud, latitud))
    ON fid = feature_id
GROUP BY feature_id
