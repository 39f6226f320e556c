WITH epochs AS (
    SELECT log_id, svid, datetime,
        arg_min(phase, line_no) FILTER (contains(sig, 'L1')) * 0.19029 AS a,
        arg_min(phase, line_no) FILTER (contains(sig, 'L5')) * 0.2548231345 AS b
    FROM signal_obs WHERE svid IS NOT NULL AND isfinite(phase)
    GROUP BY ALL HAVING a IS NOT NULL AND b IS NOT NULL
), path_steps AS (
    SELECT *, a - lag(a) OVER forth AS da, b - lag(b) OVER forth AS db
    FROM epochs WINDOW forth AS (PARTITION BY log_id, svid ORDER BY datetime)
), rough AS (
    SELECT *, 7.7713726 * ((a - sum(if(abs(da) > 50000, da, 0)) OVER forth)
        - (b - sum(if(abs(db) > 50000, db, 0)) OVER forth)) AS y
    FROM path_steps WINDOW forth AS (PARTITION BY log_id, svid ORDER BY datetime)
)
SELECT log_id, svid, datetime,
    y - sum(if(abs(dy) > 0.3, dy, 0)) OVER (PARTITION BY log_id, svid ORDER BY datetime) AS tec
FROM (SELECT *, y - lag(y) OVER (PARTITION BY log_id, svid ORDER BY datetime) AS dy FROM rough)
