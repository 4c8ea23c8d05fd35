UNPIVOT (SELECT
    (SELECT count(*) FROM districts) AS districts_raw,
    (SELECT count(*) FROM settlements) AS settlements_raw,
    (SELECT count(*) FROM facilities) AS facilities_raw,
    (SELECT count(*) FROM emergency_activity) AS activity_raw,
    (SELECT count(*) FROM clean_districts) AS districts_clean,
    (SELECT count(*) FROM clean_settlements) AS settlements_clean,
    (SELECT count(*) FROM clean_facilities) AS facilities_clean,
    (SELECT count(*) FROM clean_activity) AS activity_clean,
    (SELECT count(*) FROM facilities ANTI JOIN distinct_facilities USING (row_no)) AS facilities_repeated,
    (SELECT count(*) FROM distinct_facilities WHERE longitud + latitud IS NULL) AS facilities_no_number,
    (SELECT count(longitud + latitud) FROM distinct_facilities ANTI JOIN clean_facilities USING (row_no))
        AS facilities_out_of_box,
    (SELECT count(*) FROM clean_facilities WHERE ubigeo IS NULL) AS facilities_no_code,
    (SELECT count(*) FROM clean_settlements WHERE longitud + latitud IS NULL) AS settlements_no_coordinates,
    (SELECT count(*) FROM settlement_districts WHERE fid IS NULL) AS settlements_unmatched,
    (SELECT count(*) FROM (SELECT objectid FROM settlement_districts GROUP BY ALL HAVING count(*) > 1))
        AS settlements_multiple,
    (SELECT count(*) FROM clean_activity WHERE file_year = '2024') AS activity_in_year,
    (SELECT count(*) FROM clean_activity ANTI JOIN clean_districts USING (ubigeo) WHERE file_year = '2024')
        AS activity_unknown_district)
ON COLUMNS(*) INTO NAME counter VALUE n
