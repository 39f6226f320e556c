-- uses: minute_indices
WITH minutes AS (
    SELECT file_id, prn, minbin, band, count(*) AS n, count(*) - count(cph) AS lost
    FROM sample_bands WHERE fs IS NOT NULL GROUP BY ALL HAVING bool_and(elev > 20 AND elev <= 90)
), cases AS (
    SELECT *, [s4_1, s4_2, s4_3][band] AS s4,
        [n_cycleslip_1, n_cycleslip_2, n_cycleslip_3][band] AS slips
    FROM minutes JOIN minute_indices USING (file_id, prn, minbin) WHERE s4 IS NOT NULL
)
SELECT prn[1] AS constellation, band, CAST(least(floor(round(10 * s4, 6)), 10) AS INT) AS s4_class,
    count(*) AS n_minutes, sum(n)::BIGINT AS n_samples, sum(lost)::BIGINT AS n_lost,
    sum(slips)::BIGINT AS n_slips, avg(CAST(slips > 0 AS INT)) AS slip_share
FROM cases GROUP BY ALL
