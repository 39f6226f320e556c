-- uses: minute_indices
SELECT path, prn, minbin, file_id, arrived_at, i.* EXCLUDE (file_id, prn, minbin)
FROM (
    SELECT * FROM recordings WHERE file_id IN (SELECT file_id FROM observations)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) = 1
) JOIN minute_indices i USING (file_id)
