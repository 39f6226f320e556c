-- uses: tracks
WITH repaired AS (
    WITH input AS (SELECT *, 2 * pi() * phase AS y, 10 AS threshold FROM tracks WHERE y IS NOT NULL)
    SELECT * FROM {repair_by_bins}
), input AS MATERIALIZED (SELECT series, pos, 20 AS fs, repaired AS x FROM repaired)
SELECT log_id, svid, sig, datetime, slip, filtered AS dphi
FROM repaired LEFT JOIN {highpass} USING (series, pos)
