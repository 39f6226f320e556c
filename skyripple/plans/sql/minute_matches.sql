-- What the stream of matched minutes holds once it has caught up.
-- uses: matched_minutes, clean_exports
SELECT DISTINCT file_id, minbin, prn, phi60_1 AS ref_phi, station_id, sig_phi_l1
FROM matched_minutes JOIN clean_exports USING (station_id, minbin, prn)
WHERE sig_phi_l1 IS NOT NULL AND phi60_1 IS NOT NULL
    AND elev > 30 AND elev <= 90 AND n_samples > 590 AND cycleslips < 10
