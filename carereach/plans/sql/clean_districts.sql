SELECT fid, ubigeo, district_name,
    coalesce(len(geometry), 0)::INTEGER AS n_polygons,
    coalesce(list_sum([len(p) - 1 FOR p IN geometry]), 0)::INTEGER AS n_holes,
    coalesce(len(flatten(flatten(geometry))), 0)::INTEGER AS n_vertices
FROM district_shapes
