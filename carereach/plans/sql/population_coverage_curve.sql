SELECT *, (sum(people) OVER (PARTITION BY area ORDER BY km))::BIGINT AS people_within,
    people_within / sum(people) OVER (PARTITION BY area) AS share_within
FROM (
    SELECT area, ceil(dist_km)::BIGINT AS km, sum(people)::BIGINT AS people
    FROM nearest_facility
    JOIN (
        SELECT objectid, 'all' AS area FROM nearest_facility
        UNION SELECT objectid, ubigeo[:2] FROM geo_layers WHERE ubigeo IS NOT NULL) USING (objectid)
    WHERE nearest_facility.people > 0 AND dist_km IS NOT NULL
    GROUP BY ALL)
