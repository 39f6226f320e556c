-- An expression over lat_a, lon_a, lat_b and lon_b: their distance in kilometres.
2 * 6371.0088 * asin(sqrt(pow(sin(radians(lat_b - lat_a) / 2), 2)
    + cos(radians(lat_a)) * cos(radians(lat_b)) * pow(sin(radians(lon_b - lon_a) / 2), 2)))
