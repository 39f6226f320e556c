-- uses: located_minutes, matched_files
WITH points AS (
    SELECT minbin, station_id, ipp_lat, ipp_lon, s4
    FROM located_minutes JOIN matched_files USING (file_id) WHERE elev > 20 AND s4 IS NOT NULL
), pairs AS (
    SELECT *, {haversine} AS km
    FROM points a (minbin, station_a, lat_a, lon_a, s4_a)
    JOIN points b (minbin, station_b, lat_b, lon_b, s4_b) USING (minbin)
    WHERE station_a < station_b AND km <= 100
)
SELECT station_a, station_b, count(*) AS n_pairs, count(DISTINCT minbin) AS n_minutes,
    count(*) FILTER (s4_a > 0.2 AND s4_b > 0.2) AS n_both_disturbed,
    avg(abs(s4_a - s4_b)) AS mean_abs_diff, min(km) AS min_km
FROM pairs GROUP BY ALL
