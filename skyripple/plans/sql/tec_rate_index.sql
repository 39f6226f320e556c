-- uses: tec_leveled_arcs
WITH seconds AS (
    SELECT file_id, prn, arc_no, epoch_us(datetime) // 1000000 AS second_no,
        min(epoch_us(datetime)) AS t, arg_min(tec, datetime) AS tec
    FROM tec_leveled_arcs GROUP BY ALL
), rates AS (
    SELECT *, (tec - lag(tec) OVER forth) / (t - lag(t) OVER forth) * 60e6 AS rate
    FROM seconds WINDOW forth AS (PARTITION BY file_id, prn, arc_no ORDER BY t)
    QUALIFY second_no = lag(second_no) OVER forth + 1
)
SELECT file_id, prn, to_timestamp(second_no - second_no % 300) AS window_start,
    count(*) AS n_rates, stddev_pop(rate) AS roti, max(abs(rate)) AS max_abs_rate
FROM rates GROUP BY ALL
