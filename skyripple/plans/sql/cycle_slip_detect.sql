-- uses: repaired_bands
SELECT file_id, rec_no, band, prn, filled, y AS phase, slip FROM repaired_bands
