-- uses: samples
WITH stepped AS (
    SELECT *, if(azim BETWEEN 0 AND 360, radians(azim), NULL) AS angle,
        cph1 - lag(cph1 IGNORE NULLS) OVER forth AS step1,
        cph2 - lag(cph2 IGNORE NULLS) OVER forth AS step2,
        cph3 - lag(cph3 IGNORE NULLS) OVER forth AS step3
    FROM samples WINDOW forth AS (PARTITION BY file_id, prn, minbin ORDER BY rec_no)
)
SELECT file_id, prn, minbin, max(elev)::DOUBLE AS elev,
    if(sqrt(pow(avg(sin(angle)), 2) + pow(avg(cos(angle)), 2)) < 1e-6, NULL,
        (round(degrees(atan2(avg(sin(angle)), avg(cos(angle)))), 6) + 360) % 360) AS azim,
    10 * log10(avg(pow(10, snr1 / 10))) AS snr1,
    10 * log10(avg(pow(10, snr2 / 10))) AS snr2,
    10 * log10(avg(pow(10, snr3 / 10))) AS snr3,
    median(step1) AS cph1, median(step2) AS cph2, median(step3) AS cph3,
    stddev_samp(rng1) AS rng1, stddev_samp(rng2) AS rng2, stddev_samp(rng3) AS rng3
FROM stepped GROUP BY file_id, prn, minbin
