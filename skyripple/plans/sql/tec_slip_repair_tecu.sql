-- uses: sample_bands
WITH pairs AS (
    SELECT file_id, rec_no, b.prn, 10 + band AS pair, series, fs,
        freq_1 * 1e6 AS f1, freq * 1e6 AS fb,
        (f1 * f1) * (fb * fb) / (40.3e16 * (f1 * f1 - fb * fb))
            * 299792458 * (cph1 / f1 - cph / fb) AS y
    FROM samples JOIN sample_bands b USING (file_id, rec_no) WHERE band > 1 AND fs IS NOT NULL
), input AS (
    SELECT *, 1 AS threshold, row_number() OVER (PARTITION BY series ORDER BY rec_no) AS pos
    FROM (SELECT * FROM pairs QUALIFY count(y) OVER (PARTITION BY series ORDER BY rec_no) > 0)
)
SELECT file_id, rec_no, pair, prn, y AS raw, slip, repaired, n_slips, given_up
FROM {repair_slips} WHERE y IS NOT NULL
