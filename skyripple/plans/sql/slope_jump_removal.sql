-- uses: tracks
WITH input AS (SELECT *, pr AS y, 50000 AS threshold FROM tracks WHERE pr IS NOT NULL)
SELECT log_id, svid, sig, datetime, jump, continuous AS pr_continuous FROM {follow_slope}
