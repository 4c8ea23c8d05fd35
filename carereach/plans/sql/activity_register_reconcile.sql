SELECT codigo_unico, r.ubigeo AS register_ubigeo, count(file_year) AS n_rows, coalesce(sum(visits), 0) AS visits,
    count(*) FILTER (a.ubigeo != r.ubigeo) AS n_other_district,
    CASE WHEN count(row_no) = 0 THEN 'unregistered' WHEN count(file_year) = 0 THEN 'silent'
        WHEN n_other_district > 0 THEN 'district_differs' ELSE 'consistent' END AS status
FROM first_row_per_facility r
FULL JOIN (SELECT * FROM clean_activity WHERE file_year = '2024' AND codigo_unico IS NOT NULL) a USING (codigo_unico)
GROUP BY codigo_unico, r.ubigeo
