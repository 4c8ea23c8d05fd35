SELECT feature_id, layer, ubigeo, district_name, len(polygons)::INTEGER AS n_polygons,
    (len(flatten(polygons)) - len(polygons))::INTEGER AS n_holes, len(vertices)::INTEGER AS n_vertices,
    list_min([v[1] FOR v IN vertices]) AS min_lon, list_max([v[1] FOR v IN vertices]) AS max_lon,
    list_min([v[2] FOR v IN vertices]) AS min_lat, list_max([v[2] FOR v IN vertices]) AS max_lat
FROM (SELECT *, flatten(flatten(polygons)) AS vertices FROM zone_shapes)
