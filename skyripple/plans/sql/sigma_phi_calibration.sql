-- uses: matched_minutes, clean_exports
WITH pairs AS (
    SELECT station_id, sig_phi_l1 AS x, y, minute(minbin AT TIME ZONE 'UTC') % 5 = 0 AS held_out
    FROM matched_minutes JOIN (
        SELECT station_id, minbin, prn, avg(DISTINCT phi60_1) AS y
        FROM clean_exports WHERE phi60_1 BETWEEN 0 AND 1 GROUP BY ALL
    ) USING (station_id, minbin, prn)
    WHERE elev > 30 AND elev <= 90 AND n_samples > 590 AND cycleslips < 10 AND x BETWEEN 0 AND 1
), lines AS (
    SELECT station_id, count(*) AS n_train,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs WHERE NOT held_out GROUP BY ALL HAVING count(DISTINCT x) > 1
)
SELECT station_id, n_train, count(x) AS n_test, slope, intercept,
    sqrt(avg(pow(y - x, 2))) AS rmse_before,
    sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse_after
FROM lines LEFT JOIN (SELECT * FROM pairs WHERE held_out) USING (station_id) GROUP BY ALL
