WITH input AS (
    SELECT log_id, svid, datetime, sig, avg(phase) AS value
    FROM signal_obs WHERE svid IS NOT NULL AND sig IS NOT NULL AND isfinite(phase) GROUP BY ALL
)
SELECT * FROM {choose_pair}
