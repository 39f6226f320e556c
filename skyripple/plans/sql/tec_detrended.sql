-- uses: phase_detrend
SELECT file_id, rec_no, prn,
    pow(f1 * f2, 2) / (40.3 * (f1 * f1 - f2 * f2)) * 299792458
        * (detrended_cph1 / f1 - detrended_cph2 / f2) / (2 * pi()) AS tec12,
    pow(f1 * f3, 2) / (40.3 * (f1 * f1 - f3 * f3)) * 299792458
        * (detrended_cph1 / f1 - detrended_cph3 / f3) / (2 * pi()) AS tec13
FROM (SELECT *, freq_1 * 1e6 AS f1, freq_2 * 1e6 AS f2, freq_3 * 1e6 AS f3 FROM samples)
JOIN phase_detrend USING (file_id, rec_no, prn)
