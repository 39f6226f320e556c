-- uses: located_minutes
SELECT time_bucket(INTERVAL 15 MINUTE, minbin) AS window_start, lat_cell, lon_cell,
    count(*) AS n_minutes, count(DISTINCT file_id) AS n_files,
    count(*) FILTER (s4 > 0.2) AS n_disturbed, avg(s4) AS s4_mean, max(s4) AS s4_max,
    median(sig_phi_l1) AS sig_phi_median
FROM located_minutes WHERE elev > 20 AND s4 IS NOT NULL GROUP BY ALL
