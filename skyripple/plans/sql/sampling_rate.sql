-- uses: samples
WITH fullest AS (
    SELECT file_id, max(n) AS max_per_minute
    FROM (SELECT file_id, prn, minbin, count(*) AS n FROM samples GROUP BY ALL) GROUP BY ALL
), thresholds AS (
    SELECT file_id,
        median(freq_1) / 1575.42 AS threshold_1,
        median(freq_2) / 1575.42 AS threshold_2,
        median(freq_3) / 1575.42 AS threshold_3
    FROM samples GROUP BY ALL
)
SELECT file_id, max_per_minute,
    [rate FOR rate IN [10, 20, 40, 50] IF abs(max_per_minute - 60 * rate) < 10][1] AS fs,
    threshold_1, threshold_2, threshold_3
FROM (SELECT DISTINCT file_id FROM observations)
LEFT JOIN fullest USING (file_id) LEFT JOIN thresholds USING (file_id)
