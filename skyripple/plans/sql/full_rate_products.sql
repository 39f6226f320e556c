-- uses: normalize_observations, minute_indices
SELECT *
FROM (SELECT file_id, rec_no, prn, datetime, minbin FROM normalize_observations)
LEFT JOIN clock_free_phase USING (file_id, rec_no, prn, datetime)
LEFT JOIN minute_indices USING (file_id, prn, minbin)
