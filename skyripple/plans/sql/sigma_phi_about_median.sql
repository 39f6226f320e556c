-- uses: samples
WITH high AS (SELECT * FROM samples WHERE elev > 30),
repaired AS (
    WITH input AS (
        SELECT file_id, prn, datetime, dense_rank() OVER (ORDER BY file_id, prn) AS series,
            2 * pi() * cph1 AS y, 1 AS threshold
        FROM high
        QUALIFY row_number() OVER (PARTITION BY file_id, prn, datetime ORDER BY rec_no) = 1
            AND cph1 IS NOT NULL AND snr1 IS NOT NULL
    )
    SELECT * FROM {repair_by_bins}
), detrended AS (
    WITH input AS MATERIALIZED (SELECT series, pos, 10 AS fs, repaired AS x FROM repaired)
    SELECT * FROM repaired JOIN {highpass} USING (series, pos)
)
SELECT file_id, prn, minbin, count(*) AS n_samples, stddev_pop(residual) AS sigphi_1
FROM (
    SELECT file_id, prn, minbin,
        filtered - median(filtered) OVER (PARTITION BY file_id, datetime) AS residual
    FROM high JOIN detrended USING (file_id, prn, datetime)
) GROUP BY ALL
