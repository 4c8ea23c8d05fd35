-- The accepted zone features, each with its polygons as lists of rings of [longitude, latitude].
WITH objects AS MATERIALIZED (
    SELECT min(feature_id) AS feature_id, layer, feature FROM polygon_features WHERE json_valid(feature) GROUP BY ALL),
parsed AS (
    SELECT feature_id, layer, json_extract_string(feature, '$.properties.*') AS texts,
        [lower(trimmed(name)) FOR name IN json_keys(feature, '$.properties')] AS names,
        TRY_CAST(CASE json_extract_string(feature, '$.geometry.type')
            WHEN 'Polygon' THEN json_array(json_extract(feature, '$.geometry.coordinates'))
            WHEN 'MultiPolygon' THEN json_extract(feature, '$.geometry.coordinates') END AS DOUBLE[][][][]) AS polygons,
        texts[coalesce(list_position(names, 'ubigeo'), list_position(names, 'iddist'), list_position(names, 'codccpp'))]
            AS code
    FROM objects)
SELECT feature_id, layer, as_code(code) AS ubigeo, texts[list_position(names, 'distrito')] AS district_name, polygons
FROM parsed
WHERE len(polygons) > 0 AND len([p FOR p IN polygons IF len(p) > 0]) = len(polygons)
    AND len([r FOR r IN flatten(polygons) IF len(r) >= 4 AND r[1][:2] = r[-1][:2]]) = len(flatten(polygons))
    AND len([v FOR v IN flatten(flatten(polygons)) IF isfinite(v[1] + v[2])]) = len(flatten(flatten(polygons)))
