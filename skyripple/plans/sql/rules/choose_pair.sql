-- input: log_id, svid, datetime, sig, value (not null). Gives each epoch's first complete pair.
WITH complete AS (
    SELECT log_id, svid, datetime, pair_no, sig_1, sig_2, a.value AS f1, b.value AS f2
    FROM input a JOIN input b USING (log_id, svid, datetime) JOIN (VALUES
        (1, 'GPS_L1CA', 'GPS_L2C'), (2, 'GPS_L1CA', 'GPS_L2PY'), (3, 'BDS_B1I', 'BDS_B2I'),
        (4, 'BDS_B1I', 'BDS_B3I'), (5, 'GLO_L1CA', 'GLO_L2CA'), (6, 'GAL_L1BC', 'GAL_E5'),
        (7, 'GAL_L1BC', 'GAL_E5a'), (8, 'GAL_L1BC', 'GAL_E5b')
    ) preferred (pair_no, sig_1, sig_2) ON a.sig = sig_1 AND b.sig = sig_2
    QUALIFY pair_no = min(pair_no) OVER (PARTITION BY log_id, svid, datetime)
)
SELECT *
FROM (SELECT log_id, svid, datetime, count(*) AS n_signals FROM input GROUP BY ALL)
LEFT JOIN complete USING (log_id, svid, datetime)
