WITH cells AS (
    SELECT 'districts' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM districts) ON COLUMNS(*))
    UNION ALL SELECT 'facilities', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM facilities) ON COLUMNS(*))
    UNION ALL SELECT 'emergency_activity', *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM emergency_activity) ON COLUMNS(*))
    UNION ALL SELECT 'settlements', *
    FROM (UNPIVOT (
        SELECT COLUMNS(*) IS NULL
        FROM (SELECT * REPLACE (nullif(x, 'nan') AS x, nullif(y, 'nan') AS y) FROM settlements)) ON COLUMNS(*)))
SELECT table_name, name AS column_name, count(*) AS n_rows, count(*) FILTER (value) AS n_null,
    n_null / n_rows AS null_share
FROM cells GROUP BY table_name, name
