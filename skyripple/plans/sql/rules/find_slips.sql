-- input: series, pos (from 1), y, fs, threshold. Adds step and slip.
WITH steps AS (
    SELECT *, y - lag(y) OVER (PARTITION BY series ORDER BY pos) AS step FROM input
), medians AS (
    SELECT *, if(count(step) OVER near >= fs, median(step) OVER near, NULL) AS local_trend
    FROM steps
    WINDOW near AS (
        PARTITION BY series ORDER BY pos ROWS BETWEEN 5 * fs PRECEDING AND 5 * fs - 1 FOLLOWING)
)
SELECT *,
    NOT coalesce(abs(step - coalesce(
        last_value(local_trend IGNORE NULLS) OVER (PARTITION BY series ORDER BY pos DESC),
        last_value(local_trend IGNORE NULLS) OVER (PARTITION BY series ORDER BY pos)
    )) <= threshold, false) AS slip
FROM medians
