-- uses: samples
WITH input AS (SELECT * FROM samples)
SELECT * FROM {decorrelate}
