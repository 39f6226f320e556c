-- uses: tracks
WITH sides AS (
    SELECT *, list_position(signals, sig) AS side
    FROM tracks JOIN (VALUES
        ('G', ['GPS_L1CA', 'GPS_L2C'], [0.19029367e0, 0.24421021e0], 9.529101453519065e0),
        ('S', ['GEO_L1', 'GEO_L5'], [0.19029367e0, 0.2548231345e0], 7.7713726e0),
        ('E', ['GAL_L1BC', 'GAL_E5'], [0.19029367e0, 0.24834937e0], 8.766203502852782e0),
        ('C', ['BDS_B1I', 'BDS_B3I'], [0.19203949e0, 0.24834937e0], 9.002159172072213e0),
        ('R', ['GLO_L1CA', 'GLO_L2CA'], [0.18713637e0, 0.2406039e0], 9.76106837e0)
    ) systems (letter, signals, wavelengths, k) ON svid[1] = letter
    WHERE side > 0
), paths AS (
    WITH input AS (
        SELECT series, datetime, phase * wavelengths[side] AS y, 50000 AS threshold
        FROM sides WHERE y IS NOT NULL
    )
    SELECT series, datetime, continuous AS metres FROM {follow_slope}
), epochs AS (
    SELECT log_id, svid, datetime,
        any_value(k) * (max(metres) FILTER (side = 2) - max(metres) FILTER (side = 1)) AS y,
        any_value(k) * (max(pr) FILTER (side = 1) - max(pr) FILTER (side = 2)) AS ctec
    FROM sides LEFT JOIN paths USING (series, datetime) GROUP BY ALL
), input AS (
    SELECT log_id, svid, datetime, y, 0.3 AS threshold,
        dense_rank() OVER (ORDER BY log_id, svid) AS series
    FROM epochs WHERE y IS NOT NULL
)
SELECT log_id, svid, datetime, continuous AS ptec, ctec
FROM epochs LEFT JOIN {follow_slope} USING (log_id, svid, datetime)
