-- uses: sample_bands
WITH breaks AS (
    SELECT *, count(cph) OVER (PARTITION BY series) > 0 AND fs IS NOT NULL AS tracked,
        pos = 1 OR lead(pos) OVER forth IS NULL OR cph IS NULL
            OR epoch_us(datetime) - lag(epoch_us(datetime)) OVER forth > 2000000 AS is_break
    FROM sample_bands WINDOW forth AS (PARTITION BY series ORDER BY pos)
), masks AS (
    SELECT *, tracked AND bool_or(is_break) OVER (PARTITION BY series ORDER BY pos
        ROWS BETWEEN 180 * coalesce(fs, 0) PRECEDING AND 180 * coalesce(fs, 0) FOLLOWING) AS masked
    FROM breaks
)
SELECT file_id, rec_no, prn,
    bool_or(masked AND band = 1) AS edgegap_mask_cph1,
    bool_or(masked AND band = 2) AS edgegap_mask_cph2,
    bool_or(masked AND band = 3) AS edgegap_mask_cph3
FROM masks GROUP BY ALL
