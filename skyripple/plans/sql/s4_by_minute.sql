-- uses: samples
WITH minutes AS (
    SELECT file_id, prn, minbin,
        count(snr1) AS n_snr_1,
        count(snr2) AS n_snr_2,
        count(snr3) AS n_snr_3,
        avg(pow(10, snr1 / 10)) AS m1,
        avg(pow(10, snr2 / 10)) AS m2,
        avg(pow(10, snr3 / 10)) AS m3,
        stddev_pop(pow(10, snr1 / 10)) / m1 AS s4_1,
        stddev_pop(pow(10, snr2 / 10)) / m2 AS s4_2,
        stddev_pop(pow(10, snr3 / 10)) / m3 AS s4_3,
        s4_1 * s4_1 - 100 / m1 * (1 + 500 / (19 * m1)) AS square1,
        s4_2 * s4_2 - 100 / m2 * (1 + 500 / (19 * m2)) AS square2,
        s4_3 * s4_3 - 100 / m3 * (1 + 500 / (19 * m3)) AS square3
    FROM samples GROUP BY file_id, prn, minbin
)
SELECT file_id, prn, minbin, n_snr_1, n_snr_2, n_snr_3, s4_1, s4_2, s4_3,
    sqrt(if(square1 < 0, 0, square1)) AS s4_corrected_1,
    sqrt(if(square2 < 0, 0, square2)) AS s4_corrected_2,
    sqrt(if(square3 < 0, 0, square3)) AS s4_corrected_3
FROM minutes
