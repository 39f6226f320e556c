-- uses: samples
SELECT file_id, prn, count(dt) AS n_intervals,
    min(dt) AS min_dt, median(dt) AS median_dt, max(dt) AS max_dt,
    count(*) FILTER (dt = 0) AS n_zero, count(*) FILTER (dt > 2) AS n_gaps
FROM (
    SELECT *, (epoch_us(datetime)
        - lag(epoch_us(datetime)) OVER (PARTITION BY file_id, prn ORDER BY datetime)) / 1e6 AS dt
    FROM samples
) GROUP BY ALL
