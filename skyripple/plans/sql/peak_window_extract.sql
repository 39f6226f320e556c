-- uses: s4_by_minute
WITH peaks AS (
    SELECT file_id, prn, minbin AS peak_minbin, s4_1 AS peak_s4
    FROM s4_by_minute
    ANTI JOIN (SELECT * FROM samples WHERE elev <= 20 OR elev > 90) USING (file_id, prn, minbin)
    WHERE n_snr_1 > 590
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY round(s4_1, 6) DESC, minbin, prn) = 1
)
SELECT file_id, rec_no, prn, peak_minbin, peak_s4, datetime, snr1, cph1
FROM samples JOIN peaks USING (file_id, prn)
WHERE datetime >= peak_minbin AND datetime < peak_minbin + INTERVAL 40 SECOND
