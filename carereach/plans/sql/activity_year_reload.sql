SELECT file_year, ubigeo, load_no, count(*) AS n_rows, coalesce(sum(visits), 0) AS total_emergency
FROM (
    SELECT *, CASE WHEN max(reported_at) OVER (PARTITION BY file_year) >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
        THEN 2 ELSE 1 END AS load_no
    FROM clean_activity)
GROUP BY ALL
