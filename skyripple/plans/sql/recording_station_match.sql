-- uses: named_positions
WITH nearest AS (
    SELECT file_id, lat_a, lon_a, (
        SELECT min(struct_pack(km := {haversine}, station_id, code))
        FROM (SELECT *, lat0 AS lat_b, lon0 AS lon_b FROM stations)) AS site
    FROM named_positions p (file_id, lat_a, lon_a)
)
SELECT file_id, lat_a AS lat, lon_a AS lon, site.km AS distance_km,
    CASE WHEN lat IS NULL THEN 'no_position' WHEN coalesce(site.km > 1, true) THEN 'too_far'
        WHEN site.code IS NULL THEN 'no_code' ELSE 'matched' END AS status,
    if(status = 'matched', site.station_id, NULL) AS station_id,
    if(status = 'matched', site.code, NULL) AS code
FROM nearest
