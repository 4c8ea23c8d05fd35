SELECT ubigeo, count(*) FILTER (was) AS n_before, count(*) FILTER (stays) AS n_after,
    count(*) FILTER (NOT was) AS n_gained, count(*) FILTER (NOT stays) AS n_lost
FROM (
    SELECT codigo_unico, ubigeo, bool_or(NOT merged) AS was, bool_or(merged) AS stays
    FROM (
        SELECT codigo_unico, ubigeo, false AS merged FROM first_row_per_facility
        UNION ALL SELECT codigo_unico, ubigeo, true FROM register_merge)
    GROUP BY ALL)
GROUP BY ubigeo
