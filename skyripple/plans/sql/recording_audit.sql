-- uses: labelled_records
SELECT file_id, count(*) AS n_rows, min(datetime) AS first_time, max(datetime) AS last_time,
    count(*) FILTER (prn IS NULL) AS n_no_prn,
    count(*) FILTER (prn = 'R255') AS n_r255,
    count(*) FILTER (kept) AS n_samples,
    count(DISTINCT prn) FILTER (kept) AS n_satellites,
    count(*) FILTER (kept AND elev > 90) AS n_wrapped,
    count(*) FILTER (kept AND cph1 IS NULL) AS n_missing_cph1,
    count(*) FILTER (kept AND snr1 IS NULL) AS n_missing_snr1,
    n_samples - count(DISTINCT (prn, datetime)) FILTER (kept) AS n_repeated_epochs,
    count(*) FILTER (kept AND dt < 0) AS n_backward,
    count(*) FILTER (kept AND dt > 2000000) AS n_gaps
FROM (
    SELECT *, prn != 'R255' AS kept, epoch_us(datetime)
        - lag(epoch_us(datetime)) OVER (PARTITION BY file_id, prn ORDER BY rec_no) AS dt
    FROM labelled_records
) GROUP BY file_id
