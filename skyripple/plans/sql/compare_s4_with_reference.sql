-- uses: s4_by_minute, matched_files, clean_exports
WITH pairs AS (
    SELECT station_id, prn[1] AS constellation, s4_corrected_1 AS x, s4l1 AS y
    FROM s4_by_minute JOIN matched_files USING (file_id)
    JOIN clean_exports USING (station_id, minbin, prn)
    WHERE n_snr_1 > 590 AND elevation > 30 AND elevation <= 90 AND y IS NOT NULL
)
SELECT station_id, constellation, count(*) AS n,
    avg(x - y) AS bias, sqrt(avg(pow(x - y, 2))) AS rmse,
    if(count(DISTINCT y) > 1, 1 - sum(pow(y - x, 2)) / (count(y) * var_pop(y)), NULL) AS r2
FROM pairs GROUP BY ALL
