-- uses: named_positions
WITH fixes AS (
    SELECT file_id, count(*) FILTER (fix) AS n_fixes,
        median(lat::DOUBLE) FILTER (fix) AS lat_a, median(lon::DOUBLE) FILTER (fix) AS lon_a
    FROM (
        SELECT *, isfinite(lat) AND isfinite(lon) AND (lat, lon) != (0, 0) AS fix FROM observations
    )
    GROUP BY ALL
)
SELECT file_id, n_fixes, lat_a AS fix_lat, lon_a AS fix_lon, lat_b AS name_lat, lon_b AS name_lon,
    {haversine} AS offset_km, offset_km > 1 AS misplaced
FROM fixes LEFT JOIN named_positions p (file_id, lat_b, lon_b) USING (file_id)
