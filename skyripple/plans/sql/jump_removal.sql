-- uses: tracks
SELECT log_id, svid, sig, datetime, coalesce(abs(step) > 50000, false) AS jump,
    pr - sum(if(jump, step, 0)) OVER (PARTITION BY series ORDER BY datetime) AS pr_continuous
FROM (
    SELECT *, pr - lag(pr) OVER (PARTITION BY series ORDER BY datetime) AS step
    FROM tracks WHERE pr IS NOT NULL
)
