-- What the status board shows once it has caught up.
-- uses: matched_minutes
SELECT station_id, code, minbin AS last_minute, count(DISTINCT prn) AS n_satellites,
    max(s4) AS s4_max, first(prn ORDER BY s4 DESC, prn) AS worst_prn, max(s4) > 0.2 AS alert
FROM (
    SELECT * FROM matched_minutes WHERE s4 IS NOT NULL AND elev > 20 AND elev <= 90
    QUALIFY minbin = max(minbin) OVER (PARTITION BY station_id)
) GROUP BY ALL
