-- uses: receiver_clock
SELECT file_id, prn, time_bucket(INTERVAL 10 SECOND, datetime) AS slice_start,
    count(*) AS n_samples,
    stddev_pop(detrended_cph1 - 1574 * clock_term) AS sigma_phi_1,
    stddev_pop(detrended_cph2 - 1227 * clock_term) AS sigma_phi_2,
    median(freq_1) AS freq_1, median(freq_2) AS freq_2
FROM samples JOIN phase_detrend USING (file_id, rec_no, prn)
JOIN receiver_clock USING (file_id, datetime)
WHERE prn LIKE 'R%' AND elev > 0 GROUP BY ALL
