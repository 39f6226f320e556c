-- The channel that each GLONASS satellite's wavelength shows, by the majority of a day's minutes.
-- uses: samples
WITH minutes AS (
    SELECT prn, date_trunc('day', minbin) + INTERVAL 0 SECOND AS day_start,
        (299.792458 / abs(regr_slope(rng1, cph1)) - 1602) / 0.5625 AS estimate
    FROM samples WHERE prn LIKE 'R%' AND cph1 IS NOT NULL AND rng1 > 0
    GROUP BY file_id, prn, minbin HAVING count(*) >= 10 AND max(rng1) - min(rng1) >= 10000
),
days AS (
    SELECT prn, day_start, round(estimate)::INT AS channel, count(*) AS n_for,
        sum(count(*)) OVER (PARTITION BY prn, day_start) - count(*) AS n_against
    FROM minutes WHERE round(estimate) BETWEEN -7 AND 6 AND abs(estimate - round(estimate)) <= 0.25
    GROUP BY 1, 2, 3 QUALIFY n_for > n_against
),
starts AS (
    SELECT prn, day_start AS since, row_number() OVER in_time = 1 AS is_first FROM days
    WINDOW in_time AS (PARTITION BY prn ORDER BY day_start)
    QUALIFY channel IS DISTINCT FROM lag(channel) OVER in_time
)
SELECT days.prn, channel, IF(is_first, NULL, since) AS valid_from,
    lead(since) OVER (PARTITION BY days.prn ORDER BY since) AS valid_to,
    count(*) AS n_days, sum(n_for)::BIGINT AS n_for, sum(n_against)::BIGINT AS n_against
FROM days ASOF JOIN starts ON days.prn = starts.prn AND day_start >= since
GROUP BY days.prn, channel, since, is_first
