-- uses: first_samples
WITH slant AS (
    SELECT file_id, prn, datetime, rec_no, freq_1 * 1e6 AS f1, freq_2 * 1e6 AS f2,
        pow(f1 * f2, 2) / (40.3 * (f1 * f1 - f2 * f2)) / 1e16 AS factor,
        factor * 299792458 * (cph1 / f1 - cph2 / f2) AS carrier, factor * (rng2 - rng1) AS code
    FROM first_samples WHERE carrier IS NOT NULL AND rng1 != 0 AND rng2 != 0
), starts AS (
    SELECT *, coalesce(epoch_us(datetime) - lag(epoch_us(datetime)) OVER forth > 2000000
        OR abs(carrier - lag(carrier) OVER forth) > 1, true) AS is_start
    FROM slant WINDOW forth AS (PARTITION BY file_id, prn ORDER BY datetime)
), arcs AS (
    SELECT *,
        count(*) FILTER (is_start) OVER (PARTITION BY file_id, prn ORDER BY datetime) AS arc_no
    FROM starts
)
SELECT file_id, prn, datetime, rec_no, arc_no, count(*) OVER arc AS arc_length,
    carrier + favg(code - carrier) OVER arc AS tec
FROM arcs WINDOW arc AS (PARTITION BY file_id, prn, arc_no)
