-- Both scintillation indices per file, satellite and minute.
-- uses: sigma_phi_by_minute, s4_by_minute
SELECT * EXCLUDE (n_snr_1, n_snr_2, n_snr_3)
FROM sigma_phi_by_minute JOIN s4_by_minute USING (file_id, prn, minbin)
