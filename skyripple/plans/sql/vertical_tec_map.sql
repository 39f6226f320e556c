-- uses: tec_leveled_arcs, named_positions
WITH input AS (
    SELECT * FROM tec_leveled_arcs JOIN samples USING (file_id, prn, datetime, rec_no)
    JOIN named_positions USING (file_id) WHERE elev > 20 AND elev <= 90 AND lat IS NOT NULL
)
SELECT time_bucket(INTERVAL 1 HOUR, datetime) AS hour_start, lat_cell, lon_cell,
    count(*) AS n_samples, count(DISTINCT (file_id, prn)) AS n_links,
    median(tec * sqrt(1 - pow(6371 * cos(radians(elev)) / 6721, 2))) AS vtec
FROM {pierce} GROUP BY ALL
