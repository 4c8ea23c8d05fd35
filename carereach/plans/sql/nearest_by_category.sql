SELECT objectid, categoria, best[2] AS facility_row_no, best[1] AS dist_km
FROM (
    SELECT objectid, unnest(['POSTA', 'CENTRO', 'POLICLÍNICO', 'HOSPITAL', 'INSTITUTO']) AS categoria
    FROM usable_settlements)
LEFT JOIN (
    SELECT objectid, categoria, min((km_between(s, f), row_no)) AS best
    FROM usable_settlements s
    JOIN (SELECT * REPLACE (upper(trim(categoria, ' ')) AS categoria) FROM facility_sites) f ON true
    GROUP BY ALL) USING (objectid, categoria)
