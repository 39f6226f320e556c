-- uses: tracks, signal_phase_detrend, signal_coverage, pair_agreement
WITH input AS (SELECT *, dphi AS value FROM signal_phase_detrend WHERE dphi IS NOT NULL),
clocks AS (SELECT log_id, svid AS ref_svid, datetime, f1 FROM {choose_pair}),
best AS (
    SELECT log_id, minbin, first(svid ORDER BY round(r2, 3) DESC, svid) AS ref_svid
    FROM pair_agreement WHERE r2 IS NOT NULL GROUP BY ALL
), first_slot AS (
    SELECT d.*, pow(10, snr / 10) AS power, time_bucket(INTERVAL 1 MINUTE, datetime) AS minbin
    FROM signal_phase_detrend d JOIN tracks USING (log_id, svid, sig, datetime)
    WHERE sig IN (SELECT sig FROM signal_coverage WHERE slot = 1)
)
SELECT log_id, svid, sig, minbin, ref_svid, count(*) AS n_rows, count(dphi - f1) AS n_samples,
    stddev_samp(dphi - f1) AS sig_phi_l1, count(*) FILTER (slip) AS cycleslips,
    stddev_samp(power) / avg(power) AS s4
FROM first_slot LEFT JOIN best USING (log_id, minbin)
LEFT JOIN clocks USING (log_id, ref_svid, datetime)
GROUP BY ALL
