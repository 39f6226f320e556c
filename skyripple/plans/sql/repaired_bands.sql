-- Each tracked band's phase y with gaps filled, its slips and its repair.
-- uses: sample_bands
WITH neighbours AS (
    SELECT *,
        last_value(if(cph IS NULL, NULL, pos) IGNORE NULLS) OVER forth AS earlier_pos,
        last_value(cph IGNORE NULLS) OVER forth AS earlier,
        last_value(if(cph IS NULL, NULL, pos) IGNORE NULLS) OVER back AS later_pos,
        last_value(cph IGNORE NULLS) OVER back AS later
    FROM sample_bands WHERE fs IS NOT NULL
    WINDOW forth AS (PARTITION BY series ORDER BY pos),
        back AS (PARTITION BY series ORDER BY pos DESC)
), input AS (
    SELECT file_id, rec_no, band, prn, series, pos, fs, threshold, cph IS NULL AS filled,
        2 * pi() * coalesce(cph,
            earlier + (later - earlier) * (pos - earlier_pos) / (later_pos - earlier_pos),
            earlier, later) AS y
    FROM neighbours WHERE y IS NOT NULL
)
SELECT * FROM {repair_slips}
