WITH vertices AS (SELECT DISTINCT fid, x1, y1 FROM district_edges),
edges AS (SELECT DISTINCT fid, list_sort([[x1, y1], [x2, y2]]) AS ends FROM district_edges WHERE x1 != x2 OR y1 != y2)
SELECT fid_a, fid_b, n_shared_vertices, coalesce(n_edges, 0) AS n_shared_edges
FROM (
    SELECT a.fid AS fid_a, b.fid AS fid_b, count(*) AS n_shared_vertices
    FROM vertices a JOIN vertices b USING (x1, y1) WHERE a.fid < b.fid GROUP BY ALL)
LEFT JOIN (
    SELECT a.fid AS fid_a, b.fid AS fid_b, count(*) AS n_edges
    FROM edges a JOIN edges b USING (ends) GROUP BY ALL) USING (fid_a, fid_b)
