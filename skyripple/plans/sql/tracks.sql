-- The first line of each log, satellite, signal and time.
SELECT log_id, svid, sig, datetime, dense_rank() OVER (ORDER BY log_id, svid, sig) AS series,
    if(isfinite(pr), pr, NULL) AS pr, if(isfinite(phase), phase, NULL) AS phase,
    if(isfinite(snr), snr, NULL) AS snr
FROM signal_obs WHERE svid IS NOT NULL AND sig IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY log_id, svid, sig, datetime ORDER BY line_no) = 1
