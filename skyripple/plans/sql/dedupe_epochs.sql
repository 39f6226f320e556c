-- uses: samples
SELECT file_id, prn, datetime, rec_no, elev, azim, snr1, snr2, snr3, cph1, cph2, cph3,
    n_records, differing
FROM samples JOIN (
    SELECT file_id, min(rec_no) AS rec_no, count(*) AS n_records,
        count(DISTINCT [snr1, snr2, snr3, cph1, cph2, cph3]) > 1 AS differing
    FROM samples GROUP BY file_id, prn, datetime
) USING (file_id, rec_no)
