WITH titled AS (
    SELECT *, regexp_matches(title, '[,;]') AS dropped, CASE WHEN NOT dropped THEN standard_name(title) END AS name
    FROM (
        SELECT file_name, generate_subscripts(titles, 1)::INTEGER AS position, unnest(titles) AS title
        FROM activity_records WHERE is_header))
SELECT file_name, position, title, name, dropped,
    coalesce(name = (
        SELECT name FROM titled WHERE regexp_matches(name, 'total|aten|consul|emerg|prod')
        ORDER BY file_name, position LIMIT 1), false) AS is_volume
FROM titled
