SELECT feature_id AS fid, (p - 1)::INTEGER AS polygon_no, (r - 1)::INTEGER AS ring_no, (i - 1)::INTEGER AS edge_no,
    a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT feature_id, p, r, unnest(range(1, len(ring))) AS i, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (
        SELECT feature_id, p, generate_subscripts(rings, 1) AS r, unnest(rings) AS ring
        FROM (SELECT feature_id, generate_subscripts(polygons, 1) AS p, unnest(polygons) AS rings FROM zone_shapes)))
