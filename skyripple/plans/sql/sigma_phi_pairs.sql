-- uses: matched_phase_minutes, clean_exports
SELECT station_id, minbin, prn, file_id, elev, sigma_phi_1, phi60_1 AS ref_phi,
    count(*) AS n_exports
FROM matched_phase_minutes JOIN clean_exports USING (station_id, minbin, prn)
WHERE elev > 30 AND n_1 > 590 AND quality_1 = 0 AND n_cycleslip_1 < 10 AND phi60_1 IS NOT NULL
GROUP BY ALL
