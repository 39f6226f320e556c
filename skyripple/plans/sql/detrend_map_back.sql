-- uses: bin_detrended_bands
SELECT file_id, r.rec_no, prn, datetime,
    max(filtered) FILTER (band = 1) AS detrended_cph1,
    max(filtered) FILTER (band = 2) AS detrended_cph2
FROM labelled_records r LEFT JOIN bin_detrended_bands USING (file_id, prn, datetime) GROUP BY ALL
