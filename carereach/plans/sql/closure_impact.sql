SELECT a.facility_row_no AS row_no, count(*) AS n_settlements,
    sum(people * (b.dist_km - a.dist_km)) AS added_person_km, max(b.dist_km - a.dist_km) AS max_added_km,
    sum(CASE WHEN a.dist_km <= 20 AND b.dist_km > 20 THEN people WHEN b.dist_km IS NOT NULL THEN 0 END)::BIGINT
        AS newly_remote_people
FROM nearest_three_facilities a
JOIN usable_settlements USING (objectid)
LEFT JOIN nearest_three_facilities b ON a.objectid = b.objectid AND b.choice = 2
WHERE a.choice = 1
GROUP BY ALL
