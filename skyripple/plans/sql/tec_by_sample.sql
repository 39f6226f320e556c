-- uses: sample_bands
WITH pairs AS (
    SELECT file_id, rec_no, b.prn, band, series, fs, freq_1 * 1e6 AS f1, freq * 1e6 AS fb,
        if(fs IS NULL, NULL, (f1 * f1) * (fb * fb) / (40.3 * (f1 * f1 - fb * fb))) AS factor,
        factor * (rng - rng1) AS code, factor * 299792458 * (cph1 / f1 - cph / fb) AS y
    FROM samples JOIN sample_bands b USING (file_id, rec_no) WHERE band > 1
), input AS (
    SELECT series, rec_no, fs, y, 1 AS threshold,
        row_number() OVER (PARTITION BY series ORDER BY rec_no) AS pos
    FROM (SELECT * FROM pairs QUALIFY count(y) OVER (PARTITION BY series ORDER BY rec_no) > 0)
)
SELECT file_id, rec_no, prn,
    max(repaired) FILTER (band = 2) AS tec_cph12, max(repaired) FILTER (band = 3) AS tec_cph13,
    max(code) FILTER (band = 2) AS tec_rng12, max(code) FILTER (band = 3) AS tec_rng13
FROM pairs LEFT JOIN {repair_slips} USING (series, rec_no) GROUP BY ALL
