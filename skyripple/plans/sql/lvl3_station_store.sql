-- uses: lvl3_minute_products, lvl3_replace_redelivered, matched_files
SELECT coalesce(station_id::VARCHAR, 'unmatched') AS station,
    time_bucket(INTERVAL 24 HOURS, minbin) AS day_start,
    count(*) AS n_rows, count(DISTINCT file_id) AS n_files, count(DISTINCT prn) AS n_satellites,
    count(DISTINCT minbin) AS n_minutes, max(s4_1) AS max_s4_1,
    count(*) FILTER (good) AS n_good, avg(sigma_phi_1) FILTER (good) AS mean_sigma_phi_1
FROM (
    SELECT *, elev > 30 AND elev <= 90 AND n_1 > 590 AND quality_1 = 0 AND n_cycleslip_1 < 10 good
    FROM lvl3_minute_products WHERE file_id IN (SELECT file_id FROM lvl3_replace_redelivered)
) LEFT JOIN matched_files USING (file_id)
GROUP BY ALL
