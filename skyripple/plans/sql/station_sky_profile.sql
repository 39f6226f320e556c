-- uses: matched_minutes
WITH links AS (
    SELECT *, median(s4) OVER (PARTITION BY station_id) AS baseline
    FROM matched_minutes WHERE s4 IS NOT NULL AND elev BETWEEN 0 AND 90 AND azim BETWEEN 0 AND 360
)
SELECT station_id, CAST(if(azim = 360, 0, floor(azim / 30) * 30) AS INT) AS azim_cell,
    CAST(if(elev = 90, 80, floor(elev / 10) * 10) AS INT) AS elev_cell,
    count(*) AS n_minutes, count(DISTINCT (minbin AT TIME ZONE 'UTC')::DATE) AS n_days,
    median(s4) AS s4_median, any_value(baseline) AS station_median,
    median(s4) / nullif(any_value(baseline), 0) AS excess
FROM links GROUP BY ALL
