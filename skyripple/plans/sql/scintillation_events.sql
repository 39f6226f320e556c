-- uses: matched_minutes
WITH levels AS (
    SELECT station_id, prn, minbin, max(s4) AS level
    FROM matched_minutes WHERE elev > 20 AND elev <= 90 GROUP BY ALL HAVING level > 0.2
), runs AS (
    SELECT *, epoch_us(minbin) // 60000000
        - row_number() OVER (PARTITION BY station_id, prn ORDER BY minbin) AS run
    FROM levels
)
SELECT station_id, prn, min(minbin) AS first_minute, max(minbin) AS last_minute,
    count(*) AS n_minutes, max(level) AS s4_peak, avg(level) AS s4_mean,
    first(minbin ORDER BY level DESC, minbin) AS peak_minute
FROM runs GROUP BY station_id, prn, run
