-- uses: median_reference_phase
WITH input AS (SELECT * FROM bin_detrended_bands WHERE band = 1),
calendar AS (
    SELECT file_id, prn,
        unnest(generate_series(min(minbin), max(minbin), INTERVAL 1 MINUTE)) AS minbin
    FROM input GROUP BY file_id, prn
)
SELECT file_id, prn, minbin, stddev_samp(filtered - ref_phase) AS sig_phi_l1,
    count(filtered - ref_phase) AS n_samples, count(*) FILTER (slip) AS cycleslips,
    stddev_samp(pow(10, snr1 / 10)) / avg(pow(10, snr1 / 10)) AS s4, any_value(tau) AS tau,
    median(elev::DOUBLE) AS elev, median(azim::DOUBLE) AS azim
FROM calendar LEFT JOIN input USING (file_id, prn, minbin)
LEFT JOIN median_reference_phase USING (file_id, datetime)
LEFT JOIN {decorrelate} USING (file_id, prn, minbin)
GROUP BY ALL
