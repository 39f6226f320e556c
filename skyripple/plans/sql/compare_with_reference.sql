-- uses: matched_phase_minutes, clean_exports
WITH pairs AS (
    SELECT station_id, elev > 30 AND n_1 > 590 AND quality_1 = 0 AND n_cycleslip_1 < 10 AS kept,
        if(kept AND phi60_1 IS NOT NULL, sigma_phi_1, NULL) AS x, if(x IS NULL, NULL, phi60_1) AS y
    FROM matched_phase_minutes JOIN clean_exports USING (station_id, minbin, prn)
)
SELECT station_id, count(*) AS n_pairs, count(*) FILTER (kept) AS n_kept, count(y) AS n,
    if(count(DISTINCT y) > 1, 1 - sum(pow(y - x, 2)) / (count(y) * var_pop(y)), NULL) AS r2,
    greatest(max(x), max(y)) AS max_value
FROM pairs GROUP BY ALL
