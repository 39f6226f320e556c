-- uses: phase_detrend
SELECT file_id, datetime, count(vote) AS n_values, median(vote) AS clock_term
FROM (
    SELECT file_id, datetime,
        unnest(if(elev > 0 AND elev < 90,
            [detrended_cph1 / freq_1, detrended_cph2 / freq_2], [NULL])) AS vote
    FROM samples JOIN phase_detrend USING (file_id, rec_no, prn)
) GROUP BY ALL
