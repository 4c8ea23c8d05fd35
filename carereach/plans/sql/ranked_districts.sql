-- The district metrics, with the ranks and classes behind their labels.
SELECT *, count(*) OVER () AS n,
    row_number() OVER (ORDER BY round(eas_baseline, 9), fid) AS rank_baseline,
    row_number() OVER (ORDER BY round(eas_alternative, 9), fid) AS rank_alternative,
    quintile_of(rank_baseline, n) AS class_baseline, quintile_of(rank_alternative, n) AS class_alternative
FROM (
    SELECT * EXCLUDE (imputed),
        1e4 * n_facilities / n_pop_centers AS fac_per_10k,
        1e4 * total_emergency / n_pop_centers AS emg_per_10k,
        1 / (mean_dist_km + 1) AS inv_dist,
        scaled(fac_per_10k, country) AS fs, scaled(emg_per_10k, country) AS as_, scaled(inv_dist, country) AS acs,
        0.33 * fs + 0.33 * as_ + 0.34 * acs AS eas_baseline,
        0.20 * fs + 0.40 * as_ + 0.40 * acs AS eas_alternative
    FROM district_inputs WINDOW country AS ())
