WITH input AS (
    SELECT *, lat0 AS lat, lon0 AS lon, 30 AS elev, 360e0 * point_no / 359 AS azim
    FROM (SELECT *, unnest(range(360))::INT AS point_no FROM stations)
)
SELECT station_id, point_no, code, azim, ipp_lat AS lat, free_lon AS lon,
    degrees(atan(0.5 * tan(radians(if(isfinite(inclination), inclination, NULL))))) AS dip0
FROM {pierce}
