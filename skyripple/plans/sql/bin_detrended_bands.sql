-- Bands 1 and 2 repaired by the older rule and high-passed as if at 10 Hz.
-- uses: bin_repaired_bands
WITH input AS MATERIALIZED (SELECT series, pos, 10 AS fs, repaired AS x FROM bin_repaired_bands)
SELECT * FROM bin_repaired_bands LEFT JOIN {highpass} USING (series, pos)
