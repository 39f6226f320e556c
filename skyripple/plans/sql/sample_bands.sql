-- One row per sample and band, with the file's rate and slip threshold.
-- uses: samples, sampling_rate
SELECT file_id, rec_no, band, prn, datetime, minbin, elev, pos, fs,
    dense_rank() OVER (ORDER BY file_id, prn, band) AS series,
    [sig_1, sig_2, sig_3][band] AS sig, [freq_1, freq_2, freq_3][band] AS freq,
    [snr1, snr2, snr3][band] AS snr, [cph1, cph2, cph3][band] AS cph,
    [rng1, rng2, rng3][band] AS rng, [threshold_1, threshold_2, threshold_3][band] AS threshold
FROM (SELECT *, unnest([1, 2, 3]) AS band FROM samples) JOIN sampling_rate USING (file_id)
