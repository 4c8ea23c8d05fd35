(CASE WHEN $2 = 1 THEN 1 ELSE greatest(1, ceil(5 * ($1 - 1) / ($2 - 1))) END)::INTEGER
