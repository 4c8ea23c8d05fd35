SELECT objectid, easting_m, northing_m FROM usable_settlements
