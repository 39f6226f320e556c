-- uses: samples, minute_indices
WITH latest AS (
    SELECT * FROM recordings
    WHERE contains(path, '_lvl0') AND file_id IN (SELECT file_id FROM observations)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) = 1
), bins AS (
    SELECT DISTINCT file_id, prn, minbin,
        unnest([2, 3]) AS level, unnest([date_trunc('second', datetime), minbin]) AS bin
    FROM samples
)
SELECT file_id, level, replace(path, '_lvl0', '_lvl' || level) AS output_path,
    count(bin) AS n_rows, count(DISTINCT prn) AS n_satellites,
    min(bin) AS first_bin, max(bin) AS last_bin, avg(s4_1) AS mean_s4_1,
    max(sigma_phi_1) FILTER (quality_1 = 0) AS max_sigma_phi_1
FROM (SELECT *, unnest([2, 3]) AS level FROM latest)
LEFT JOIN (SELECT * FROM bins JOIN minute_indices USING (file_id, prn, minbin)) USING (file_id, level)
GROUP BY file_id, level, path
