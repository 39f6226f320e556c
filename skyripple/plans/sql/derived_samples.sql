-- Every sample with all that the phase chain derives for it.
-- uses: clock_free_phase, tec_by_sample, tec_detrended
SELECT *
FROM samples JOIN clock_free_phase USING (file_id, rec_no, prn, datetime)
JOIN tec_by_sample USING (file_id, rec_no, prn) JOIN tec_detrended USING (file_id, rec_no, prn)
JOIN receiver_clock USING (file_id, datetime)
