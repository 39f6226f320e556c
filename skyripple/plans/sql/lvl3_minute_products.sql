-- uses: derived_samples, minute_indices
SELECT *
FROM (
    SELECT file_id, prn, minbin,
        arg_min(COLUMNS('^(datetime|elev|azim|snr.|tec.*|clock_term)$'), rec_no)
    FROM derived_samples GROUP BY file_id, prn, minbin
) JOIN minute_indices USING (file_id, prn, minbin)
