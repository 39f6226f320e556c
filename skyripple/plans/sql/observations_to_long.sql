-- uses: sample_bands
SELECT file_id, rec_no, band, datetime, prn AS svid, sig, freq AS freq_mhz, rng AS pr,
    cph AS phase, CAST(snr AS DOUBLE) AS snr
FROM sample_bands WHERE snr IS NOT NULL OR cph IS NOT NULL
