SELECT spec, fid, ubigeo, score, CASE WHEN score IS NOT NULL THEN coalesce(share, 0) END AS shade,
    CASE WHEN score IS NOT NULL THEN least(6, 1 + floor(6 * shade)) END::INTEGER AS colour_class,
    ubigeo IS NULL AS no_data
FROM (
    SELECT *, (score - min(score) OVER map) / nullif(max(score) OVER map - min(score) OVER map, 0) AS share
    FROM (SELECT fid, ubigeo, unnest(['baseline', 'alternative']) AS spec FROM clean_districts WHERE n_polygons > 0)
    LEFT JOIN (SELECT DISTINCT spec, ubigeo, score FROM scores_by_weighting) USING (spec, ubigeo)
    WINDOW map AS (PARTITION BY spec))
