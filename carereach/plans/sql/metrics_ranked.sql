SELECT row_number() OVER (ORDER BY round(eas_baseline, 9) DESC, fid) AS position, * FROM district_metrics
