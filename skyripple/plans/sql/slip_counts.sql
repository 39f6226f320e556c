-- Samples, measured phases and cycle slips per file, satellite and minute.
-- uses: samples, cycle_slip_detect
SELECT file_id, prn, minbin, count(*) AS n_samples,
    count(cph1) AS n_phase_1, count(cph2) AS n_phase_2, count(cph3) AS n_phase_3,
    count(*) FILTER (1 IN bands) AS n_cycleslip_1,
    count(*) FILTER (2 IN bands) AS n_cycleslip_2,
    count(*) FILTER (3 IN bands) AS n_cycleslip_3
FROM samples LEFT JOIN (
    SELECT file_id, rec_no, list(band) AS bands
    FROM cycle_slip_detect WHERE slip AND NOT filled GROUP BY ALL
) USING (file_id, rec_no)
GROUP BY ALL
