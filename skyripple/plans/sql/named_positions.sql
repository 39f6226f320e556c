-- The position in each recording's path; null if there is none.
WITH parts AS (
    SELECT file_id, regexp_extract(
            path, '_([0-9]+(?:\.[0-9]+)?)([EW])_([0-9]+(?:\.[0-9]+)?)([NS])', ['x', 'ew', 'y', 'ns']
        ) AS p,
        TRY_CAST(p['x'] AS DOUBLE) AS x, TRY_CAST(p['y'] AS DOUBLE) AS y
    FROM recordings
)
SELECT file_id, if(y > 90, y / 10000, y) * if(p.ns = 'S', -1, 1) AS lat,
    if(x > 180, x / 10000, x) * if(p.ew = 'W', -1, 1) AS lon
FROM parts
