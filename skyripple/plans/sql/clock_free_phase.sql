-- uses: receiver_clock
SELECT file_id, rec_no, prn, datetime,
    detrended_cph1 - clock_term * freq_1 AS detrended_noclk_cph1,
    detrended_cph2 - clock_term * freq_2 AS detrended_noclk_cph2,
    detrended_cph3 - clock_term * freq_3 AS detrended_noclk_cph3
FROM samples JOIN phase_detrend USING (file_id, rec_no, prn)
JOIN receiver_clock USING (file_id, datetime)
