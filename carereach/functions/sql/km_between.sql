(sqrt(($1.easting_m - $2.easting_m) * ($1.easting_m - $2.easting_m)
    + ($1.northing_m - $2.northing_m) * ($1.northing_m - $2.northing_m)) / 1000)
