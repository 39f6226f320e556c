-- uses: matched_phase_minutes, station_enriched_minutes
SELECT station_id, prn, minbin, n_new, coalesce(n_old, 0) AS n_old, sigma_new, sigma_old
FROM (
    SELECT station_id, prn, minbin, count(*) AS n_new, avg(sigma_phi_1) AS sigma_new
    FROM matched_phase_minutes JOIN sampling_rate USING (file_id)
    WHERE quality_1 = 0 AND elev > 20 AND n_1 > 60 * fs - 10 GROUP BY ALL
) LEFT JOIN (
    SELECT station_id, prn, minbin, count(*) AS n_old, avg(sig_phi_l1) AS sigma_old
    FROM station_enriched_minutes WHERE n_samples > 1190 AND elev > 20 GROUP BY ALL
) USING (station_id, prn, minbin)
