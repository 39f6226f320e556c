-- uses: clock_free_phase, edge_gap_mask
WITH minutes AS (
    SELECT file_id, prn, minbin,
        stddev_pop(detrended_noclk_cph1) AS sigma_phi_1,
        stddev_pop(detrended_noclk_cph2) AS sigma_phi_2,
        stddev_pop(detrended_noclk_cph3) AS sigma_phi_3,
        count(detrended_noclk_cph1) AS n_1,
        count(detrended_noclk_cph2) AS n_2,
        count(detrended_noclk_cph3) AS n_3,
        count(*) FILTER (cycleslips_cph1) AS n_cycleslip_1,
        count(*) FILTER (cycleslips_cph2) AS n_cycleslip_2,
        count(*) FILTER (cycleslips_cph3) AS n_cycleslip_3,
        CAST(bool_or(edgegap_mask_cph1) AS INT) AS quality_1,
        CAST(bool_or(edgegap_mask_cph2) AS INT) AS quality_2,
        CAST(bool_or(edgegap_mask_cph3) AS INT) AS quality_3
    FROM samples JOIN phase_detrend USING (file_id, rec_no, prn)
    JOIN clock_free_phase USING (file_id, rec_no, prn)
    JOIN edge_gap_mask USING (file_id, rec_no, prn)
    GROUP BY ALL
)
SELECT * REPLACE (
    if(sigma_phi_1 < 1e-5, 0, sigma_phi_1) AS sigma_phi_1,
    if(sigma_phi_2 < 1e-5, 0, sigma_phi_2) AS sigma_phi_2,
    if(sigma_phi_3 < 1e-5, 0, sigma_phi_3) AS sigma_phi_3
) FROM minutes
