-- uses: repaired_bands
SELECT file_id, rec_no, band, prn, repaired, n_slips, given_up FROM repaired_bands
