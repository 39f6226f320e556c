-- input: series, datetime, y, threshold. Adds pos, slip and repaired.
WITH steps AS (
    SELECT *, row_number() OVER forth AS pos, epoch_us(datetime) AS t, y - lag(y) OVER forth AS step
    FROM input WINDOW forth AS (PARTITION BY series ORDER BY datetime)
), knots AS (
    SELECT series, t - t % 10000000 + 5000000 AS t0, median(step) AS k0
    FROM steps WHERE step IS NOT NULL GROUP BY ALL
), segments AS (
    SELECT *, lead(t0) OVER forth AS t1, lead(k0) OVER forth AS k1,
        if(row_number() OVER forth = 1, 0, t0) AS holds_from
    FROM knots WINDOW forth AS (PARTITION BY series ORDER BY t0)
    QUALIFY t1 IS NOT NULL
), flagged AS (
    SELECT s.*, t0 IS NOT NULL AS judged,
        judged AND NOT coalesce(
            abs(step - (k0 + (k1 - k0) * (t - t0) / (t1 - t0))) <= threshold, false) AS slip
    FROM steps s ASOF LEFT JOIN segments g ON s.series = g.series AND s.t >= g.holds_from
), filled AS (
    SELECT *, last_value(if(slip, NULL, step) IGNORE NULLS)
        OVER (PARTITION BY series ORDER BY pos DESC) AS good
    FROM flagged
)
SELECT *,
    CASE WHEN NOT judged THEN y
        WHEN good IS NOT NULL THEN sum(good) OVER (PARTITION BY series ORDER BY pos) END AS repaired
FROM filled
