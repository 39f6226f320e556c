-- Bands 1 and 2 repaired by the older rule.
-- uses: first_samples
WITH input AS (
    SELECT *, dense_rank() OVER (ORDER BY file_id, prn, band) AS series, 1 AS threshold
    FROM (SELECT *, unnest([1, 2]) AS band, 2 * pi() * unnest([cph1, cph2]) AS y FROM first_samples)
    WHERE y IS NOT NULL AND snr1 IS NOT NULL
)
SELECT * FROM {repair_by_bins}
