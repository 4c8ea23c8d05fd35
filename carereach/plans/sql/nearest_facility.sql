SELECT objectid, people, best[2] AS facility_row_no, best[1] AS dist_km
FROM usable_settlements
LEFT JOIN (
    SELECT objectid, min((km_between(s, f), row_no)) AS best
    FROM usable_settlements s JOIN facility_sites f ON true
    GROUP BY objectid) USING (objectid)
