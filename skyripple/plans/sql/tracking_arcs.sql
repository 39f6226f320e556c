-- What the stream of tracking arcs holds once it has caught up.
-- uses: samples
WITH gaps AS (
    SELECT *, epoch_us(datetime) - lag(epoch_us(datetime)) OVER forth > 2000000 AS after_gap
    FROM samples WHERE cph1 IS NOT NULL
    WINDOW forth AS (PARTITION BY file_id, prn ORDER BY datetime)
), arcs AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY file_id, prn ORDER BY datetime) AS arc
    FROM gaps
)
SELECT file_id, prn, min(datetime) AS arc_start, max(datetime) AS arc_end, count(*) AS n_samples,
    min(snr1) AS min_snr1
FROM arcs GROUP BY file_id, prn, arc
