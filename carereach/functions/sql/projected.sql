-- The rows of the table $1 that UTM zone 18 south serves, in metres. alpha holds Krüger's WGS84 coefficients.
(SELECT * EXCLUDE (t, xi, eta, alpha),
    500000 + 0.9996e0 * 6367449.145823415e0 * (eta + list_sum(
        [alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4, 5]])) AS easting_m,
    10000000 + 0.9996e0 * 6367449.145823415e0 * (xi + list_sum(
        [alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4, 5]])) AS northing_m
FROM (
    SELECT *,
        sinh(asinh(tan(radians(latitud)))
             - 8.181919084262149e-2 * atanh(8.181919084262149e-2 * sin(radians(latitud)))) AS t,
        atan2(t, cos(radians(longitud + 75))) AS xi,
        asinh(sin(radians(longitud + 75)) / sqrt(t * t + cos(radians(longitud + 75)) ^ 2)) AS eta,
        [8.377318206244698e-4, 7.608527773572307e-7, 1.197645503329453e-9,
         2.429170607201359e-12, 5.711757677865804e-15] AS alpha
    FROM $1 WHERE longitud BETWEEN -105 AND -45 AND latitud BETWEEN -80 AND 84))
