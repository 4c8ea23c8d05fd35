-- The clean reports that name a facility and a valid month.
SELECT *, make_date(file_year::INTEGER, mes::INTEGER, 1) AS month_start
FROM clean_activity
WHERE codigo_unico IS NOT NULL AND regexp_full_match(file_year, '[0-9]{4}') AND file_year BETWEEN '1900' AND '2099'
    AND mes BETWEEN 1 AND 12 AND mes = floor(mes)
