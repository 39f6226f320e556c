-- uses: first_samples
WITH input AS (
    SELECT *, dense_rank() OVER (ORDER BY file_id, prn) AS series,
        row_number() OVER (PARTITION BY file_id, prn ORDER BY datetime) AS pos,
        2 * pi() * cph1 AS y, 20 AS fs, 1 AS threshold
    FROM first_samples WHERE cph1 IS NOT NULL AND snr1 IS NOT NULL
), filled AS (
    SELECT *, if(slip, NULL, step) AS good, coalesce(
        last_value(good IGNORE NULLS) OVER (PARTITION BY series ORDER BY pos DESC),
        last_value(good IGNORE NULLS) OVER (PARTITION BY series ORDER BY pos)) AS kept
    FROM {find_slips}
)
SELECT file_id, rec_no, prn, datetime, slip,
    first_value(y) OVER forth + sum(kept) OVER forth AS repaired
FROM filled WINDOW forth AS (PARTITION BY series ORDER BY pos)
