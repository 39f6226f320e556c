-- The minute files with null for missing values.
SELECT file_id, minbin, prn, if(isfinite(sig_phi_l1), sig_phi_l1, NULL) AS sig_phi_l1,
    n_samples, cycleslips, if(isfinite(s4), s4, NULL) AS s4, if(isfinite(tau), tau, NULL) AS tau,
    if(isfinite(elev), elev, NULL) AS elev, if(isfinite(azim), azim, NULL) AS azim
FROM legacy_minutes
