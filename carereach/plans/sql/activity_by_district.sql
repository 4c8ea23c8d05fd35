SELECT ubigeo, count(*) AS n_rows, count(*) FILTER (visits IS NULL) AS n_unreadable,
    coalesce(sum(visits), 0) AS total_emergency
FROM clean_activity WHERE file_year = '2024' AND ubigeo IS NOT NULL
GROUP BY ubigeo
