-- uses: derived_samples, minute_indices
SELECT *
FROM (
    SELECT file_id, prn, time_bucket(INTERVAL 1 SECOND, datetime) AS secbin, minbin,
        arg_min(COLUMNS('^(datetime|elev|azim|snr.|tec.*|clock_term)$'), rec_no),
        arg_min(COLUMNS('^(cph.|rng.|detrended_noclk_cph.)$'), rec_no)
    FROM derived_samples GROUP BY file_id, prn, secbin, minbin
) JOIN minute_indices USING (file_id, prn, minbin)
