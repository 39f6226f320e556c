-- uses: signal_phase_detrend
WITH input AS (SELECT *, dphi AS value FROM signal_phase_detrend WHERE dphi IS NOT NULL)
SELECT log_id, svid, time_bucket(INTERVAL 1 MINUTE, datetime) AS minbin,
    count(*) AS n_epochs, count(f1) AS n_paired,
    if(count(f1) = count(*) AND count(DISTINCT f1) > 1,
        1 - sum(pow(f1 - f2, 2)) / (count(*) * var_pop(f1)), NULL) AS r2
FROM {choose_pair} GROUP BY ALL
