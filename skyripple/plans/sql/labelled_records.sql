-- Every level-0 record with its names and frequencies, and null for missing measurements.
SELECT file_id, rec_no, datetime, time_bucket(INTERVAL 1 MINUTE, datetime) AS minbin,
    s.name AS cons, svid, s.letter || printf('%02d', svid) AS prn, elev, azim,
    sig_1, sig_2, sig_3, freq_1, freq_2, freq_3,
    nullif(snr1, 0) AS snr1,
    nullif(snr2, 0) AS snr2,
    nullif(snr3, 0) AS snr3,
    if(isfinite(cph1), nullif(cph1, 0), NULL) AS cph1,
    if(isfinite(cph2), nullif(cph2, 0), NULL) AS cph2,
    if(isfinite(cph3), nullif(cph3, 0), NULL) AS cph3,
    if(isfinite(rng1), rng1, NULL) AS rng1,
    if(isfinite(rng2), rng2, NULL) AS rng2,
    if(isfinite(rng3), rng3, NULL) AS rng3
FROM observations o LEFT JOIN (VALUES
    (0, 'GPS', 'G', 'GPS_L1CA', 'GPS_L2C', 'GPS_L5', 1575.42e0, 1227.60e0, 1176.45e0),
    (1, 'SBS', 'S', NULL, NULL, NULL, NULL, NULL, NULL),
    (2, 'GAL', 'E', 'GAL_L1BC', 'GAL_E5a', 'GAL_E5b', 1575.42e0, 1176.45e0, 1207.14e0),
    (3, 'BDS', 'C', 'BDS_B1I', 'BDS_B2I', 'BDS_B3I', 1561.098e0, 1207.14e0, 1268.52e0),
    (6, 'GLO', 'R', 'GLO_L1CA', 'GLO_L2C', 'GLO_L3', 1602e0, 1246.60e0, 1202.025e0)
) s (code, name, letter, sig_1, sig_2, sig_3, freq_1, freq_2, freq_3) ON o.cons = s.code
