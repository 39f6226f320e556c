-- uses: bin_detrended_bands
SELECT file_id, datetime,
    row_number() OVER (PARTITION BY file_id ORDER BY datetime) - 1 AS epoch_no,
    n_values, if(epoch_no >= 1000, middle, NULL) AS ref_phase
FROM (
    SELECT file_id, datetime, count(filtered) AS n_values, median(filtered) AS middle
    FROM bin_detrended_bands WHERE band = 1 AND prn NOT LIKE 'S%' GROUP BY ALL
)
