-- uses: located_minutes
WITH RECURSIVE points AS (
    SELECT *, dense_rank() OVER (ORDER BY minbin, lat_cell, lon_cell) AS node
    FROM located_minutes WHERE elev > 20 AND s4 > 0.2
), nodes AS (
    SELECT DISTINCT node, minbin, lat_cell, lon_cell FROM points
), edges AS (
    SELECT a.node AS source, b.node AS target
    FROM nodes a JOIN nodes b
        ON b.minbin BETWEEN a.minbin - INTERVAL 1 MINUTE AND a.minbin + INTERVAL 1 MINUTE
    WHERE abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) IN (0, 1, 359)
), reached (origin, node) AS (
    SELECT source, source FROM edges GROUP BY source HAVING min(target) = source
    UNION
    SELECT origin, target FROM reached JOIN edges ON node = source WHERE target > origin
), regions AS (
    SELECT node, min(origin) AS origin FROM reached GROUP BY node
)
SELECT o.minbin AS first_minute, o.lat_cell AS first_lat_cell, o.lon_cell AS first_lon_cell,
    max(p.minbin) AS last_minute, count(DISTINCT p.node) AS n_nodes, count(*) AS n_points,
    count(DISTINCT file_id) AS n_files, max(s4) AS s4_max
FROM points p JOIN regions USING (node) JOIN nodes o ON o.node = origin GROUP BY ALL
