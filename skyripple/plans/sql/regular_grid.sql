-- uses: tracks
WITH grid AS (
    SELECT log_id, svid, sig, series,
        unnest(generate_series(min(datetime), max(datetime), INTERVAL 50 MILLISECOND)) AS datetime
    FROM tracks GROUP BY log_id, svid, sig, series
), cells AS (
    SELECT g.*, epoch_us(datetime) AS t, k.sig IS NOT NULL AS observed,
        unnest(['phase', 'snr']) AS quantity, unnest([phase, snr]) AS y
    FROM grid g LEFT JOIN tracks k USING (series, datetime)
), filled AS (
    SELECT *,
        last_value(y IGNORE NULLS) OVER forth AS y0, max(t) FILTER (y IS NOT NULL) OVER forth AS t0,
        last_value(y IGNORE NULLS) OVER back AS y1, min(t) FILTER (y IS NOT NULL) OVER back AS t1,
        coalesce(y, y0 + (y1 - y0) * (t - t0) / (t1 - t0), y0) AS value
    FROM cells
    WINDOW forth AS (PARTITION BY series, quantity ORDER BY t),
        back AS (PARTITION BY series, quantity ORDER BY t DESC)
)
SELECT log_id, svid, sig, datetime, observed,
    max(value) FILTER (quantity = 'phase') AS phase, max(value) FILTER (quantity = 'snr') AS snr
FROM filled GROUP BY ALL
