SELECT objectid, best[2] AS facility_row_no, best[1] AS dist_km, best[1] - n.dist_km AS extra_km
FROM nearest_facility n
LEFT JOIN (
    SELECT objectid, min((km_between(s, f), row_no)) AS best
    FROM usable_settlements s JOIN facility_sites f ON true
    WHERE codigo_unico IN (
        SELECT codigo_unico FROM clean_activity WHERE file_year = '2024' GROUP BY ALL HAVING sum(visits) > 0)
    GROUP BY objectid) USING (objectid)
