-- uses: sigma_phi_about_median, matched_files, clean_exports
WITH means AS (
    SELECT station_id, prn, avg(phi60_1) AS ref_phi, avg(elevation) AS ref_elevation
    FROM clean_exports WHERE phi60_1 IS NOT NULL AND elevation IS NOT NULL GROUP BY ALL
)
SELECT file_id, prn, minbin, station_id, n_samples, sigphi_1, ref_phi, ref_elevation
FROM sigma_phi_about_median JOIN matched_files USING (file_id) JOIN means USING (station_id, prn)
WHERE ref_phi >= 0
QUALIFY minbin >= min(minbin) OVER (PARTITION BY file_id) + INTERVAL 5 MINUTE
    AND minbin <= max(minbin) OVER (PARTITION BY file_id) - INTERVAL 5 MINUTE
    AND ref_elevation >= 30 AND n_samples >= 590
