WITH signals AS (
    SELECT unnest(names) AS sig, mhz::DOUBLE AS freq_mhz, slot FROM (VALUES
        (1575.42, 1, ['GPS_L1CA', 'GEO_L1', 'QZS_L1CA', 'GAL_L1BC', 'GAL_E1']),
        (1575.42, 4, ['GPS_L1P']), (1602, 1, ['GLO_L1CA']), (1602, 4, ['GLO_L1P']),
        (1561.098, 1, ['BDS_B1I']), (1227.60, 2, ['GPS_L2C', 'QZS_L2C']),
        (1227.60, 4, ['GPS_L2PY']), (1246.60, 2, ['GLO_L2C', 'GLO_L2CA']),
        (1246.60, 4, ['GLO_L2P']), (1176.45, 1, ['IRNSS_L5']),
        (1176.45, 2, ['GAL_E5a', 'SBAS_L5', 'GEO_L5']), (1176.45, 3, ['GPS_L5', 'QZS_L5']),
        (1207.14, 2, ['BDS_B2I']), (1207.14, 3, ['GAL_E5b']), (1268.52, 3, ['BDS_B3I']),
        (1191.795, 4, ['GAL_E5']), (1278.75, 4, ['GAL_E6BC']), (1202.025, 4, ['GLO_L3'])
    ) bands (mhz, slot, names)
)
SELECT sig, freq_mhz, slot, count(*) AS n_rows, count(*) FILTER (isfinite(phase)) AS n_phase,
    count(DISTINCT svid) AS n_satellites
FROM signal_obs LEFT JOIN signals USING (sig) WHERE sig IS NOT NULL GROUP BY ALL
