-- input: lat, lon, elev, azim. Adds the pierce point, with free_lon not wrapped, and its cell.
SELECT *,
    pi() / 2 - radians(elev) - asin(6371 * cos(radians(elev)) / 6721) AS psi,
    asin(greatest(-1, least(1,
        sin(radians(lat)) * cos(psi) + cos(radians(lat)) * sin(psi) * cos(radians(azim))))) AS phi,
    degrees(phi) AS ipp_lat,
    lon + degrees(asin(greatest(-1, least(1, sin(psi) * sin(radians(azim)) / cos(phi)))))
        AS free_lon,
    free_lon + CASE WHEN free_lon >= 180 THEN -360 WHEN free_lon < -180 THEN 360 ELSE 0 END
        AS ipp_lon,
    CAST(floor(round(ipp_lat, 6)) AS INT) AS lat_cell,
    CAST(floor(round(ipp_lon, 6)) AS INT) AS lon_cell
FROM input
