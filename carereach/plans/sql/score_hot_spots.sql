WITH standard AS (
    SELECT fid, ubigeo, (eas_baseline - avg(eas_baseline) OVER ()) / nullif(stddev_pop(eas_baseline) OVER (), 0) AS z
    FROM district_metrics),
borders AS (SELECT fid_a, fid_b FROM district_adjacency UNION ALL SELECT fid_b, fid_a FROM district_adjacency)
SELECT own.fid, own.ubigeo, count(other.fid) AS n_neighbours, own.z AS z_score, avg(other.z) AS neighbour_z,
    z_score * neighbour_z AS local_moran,
    ['low', 'high'][1 + (z_score > 0)::INTEGER] || '-' || ['low', 'high'][1 + (neighbour_z > 0)::INTEGER] AS pattern
FROM standard own LEFT JOIN borders ON fid_a = own.fid LEFT JOIN standard other ON fid_b = other.fid
GROUP BY own.fid, own.ubigeo, own.z
