SELECT fid, ubigeo, (p - 1)::INTEGER AS polygon_no, (r - 1)::INTEGER AS ring_no, (i - 1)::INTEGER AS edge_no,
    a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
FROM (
    SELECT fid, ubigeo, p, r, unnest(range(1, len(ring))) AS i, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (
        SELECT fid, ubigeo, p, generate_subscripts(rings, 1) AS r, unnest(rings) AS ring
        FROM (SELECT fid, ubigeo, generate_subscripts(geometry, 1) AS p,
        unnest(geometry) AS rings FROM district_shapes)))
