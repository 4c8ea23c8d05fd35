SELECT file_year, as_code(filled['ubigeo']) AS ubigeo, as_count(filled[name]) AS visits
FROM (SELECT DISTINCT file_year, filled FROM delivered_activity)
JOIN (SELECT DISTINCT name FROM activity_header_map WHERE is_volume) ON true
