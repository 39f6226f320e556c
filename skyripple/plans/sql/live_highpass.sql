-- What the stream of high-passed phases holds once it has caught up.
WITH accepted AS (
    SELECT * FROM signal_obs WHERE svid IS NOT NULL AND sig IS NOT NULL AND isfinite(phase)
    QUALIFY coalesce(datetime > max(datetime) OVER (PARTITION BY log_id, svid, sig ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), input AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY log_id, svid, sig) AS series,
        row_number() OVER (PARTITION BY log_id, svid, sig ORDER BY line_no) AS pos,
        2 * pi() * phase AS x, 20 AS fs
    FROM accepted
)
SELECT log_id, line_no, svid, sig, datetime, pos - 1 AS sample_no, filtered AS dphi
FROM input JOIN {highpass} USING (series, pos)
