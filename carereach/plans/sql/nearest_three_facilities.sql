SELECT objectid, generate_subscripts(best, 1)::INTEGER AS choice,
    unnest(best)[2] AS facility_row_no, unnest(best)[1] AS dist_km
FROM (
    SELECT objectid, min((km_between(s, f), row_no), 3) AS best
    FROM usable_settlements s JOIN facility_sites f ON true
    GROUP BY objectid)
