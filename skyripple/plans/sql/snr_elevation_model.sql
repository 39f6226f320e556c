-- uses: sample_bands, matched_files
WITH points AS (
    SELECT station_id, prn[1] AS constellation, band, elev, sin(radians(elev)) AS x, snr
    FROM sample_bands JOIN matched_files USING (file_id)
    WHERE elev > 0 AND elev <= 90 AND snr IS NOT NULL
), lines AS (
    SELECT station_id, constellation, band,
        regr_intercept(snr, x) AS intercept, regr_slope(snr, x) AS slope
    FROM points GROUP BY ALL HAVING max(elev) - min(elev) >= 2
)
SELECT station_id, constellation, band, count(*) AS n, intercept, slope,
    sqrt(avg(pow(snr - intercept - slope * x, 2))) AS rmse,
    min(elev) AS min_elev, max(elev) AS max_elev
FROM points JOIN lines USING (station_id, constellation, band) GROUP BY ALL
