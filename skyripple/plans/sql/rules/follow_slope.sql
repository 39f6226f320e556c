-- input: series, datetime, y, threshold. Adds jump and continuous, correcting jump after jump.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER forth AS pos, y - lag(y) OVER forth AS step,
        (epoch_us(datetime) - lag(epoch_us(datetime)) OVER forth) / 1e6 AS dt,
        coalesce(abs(step) / least(dt, 5) > threshold, false) AS jump,
        (arg_max(y, datetime) OVER whole - arg_min(y, datetime) OVER whole) * 1e6
            / (epoch_us(max(datetime) OVER whole) - epoch_us(min(datetime) OVER whole)) AS overall
    FROM input
    WINDOW forth AS (PARTITION BY series ORDER BY datetime), whole AS (PARTITION BY series)
), corrected (series, pos, kept, slope) AS (
    SELECT series, pos, coalesce(step, y), coalesce(step / dt, overall) FROM steps WHERE NOT jump
    UNION ALL
    SELECT s.series, s.pos, least(dt, 5) * c.slope, least(dt, 5) * c.slope / dt
    FROM corrected c JOIN steps s ON s.series = c.series AND s.pos = c.pos + 1 AND s.jump
)
SELECT *, fsum(kept) OVER (PARTITION BY series ORDER BY pos) AS continuous
FROM steps JOIN corrected USING (series, pos)
