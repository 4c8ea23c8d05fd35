WITH cuts AS (
    SELECT list_sort(list(round(COLUMNS(['fs', 'as_', 'acs']), 9)))[(count(*) - 1) // 5 + 1] FROM district_metrics)
SELECT fid, ubigeo, district_name, m.fs, m.as_, m.acs, eas_baseline
FROM district_metrics m
JOIN cuts ON round(m.fs, 9) <= cuts.fs AND round(m.as_, 9) <= cuts.as_ AND round(m.acs, 9) <= cuts.acs
