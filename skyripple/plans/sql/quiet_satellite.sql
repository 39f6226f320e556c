-- uses: matched_files, clean_exports
WITH spans AS (
    SELECT file_id, station_id, min(datetime) AS first_time, max(datetime) AS last_time
    FROM observations JOIN matched_files USING (file_id) GROUP BY ALL
), seen AS (
    SELECT *, count(DISTINCT minbin) OVER (PARTITION BY file_id) AS n
    FROM spans JOIN clean_exports USING (station_id)
    WHERE elevation > 30 AND minbin BETWEEN first_time AND last_time
), candidates AS (
    SELECT file_id, prn, max(phi60_1) AS phi
    FROM seen WHERE prn IS NOT NULL GROUP BY ALL HAVING count(phi60_1) = max(n)
)
SELECT file_id, station_id, coalesce(n, 0) AS n_epochs, count(prn) AS n_candidates,
    first(prn ORDER BY phi, prn) AS prn, min(phi) AS max_phi, min(phi) <= 0.08 AS is_quiet
FROM spans LEFT JOIN (SELECT DISTINCT file_id, n FROM seen) USING (file_id)
LEFT JOIN candidates USING (file_id) GROUP BY ALL
