-- uses: bin_repaired_bands
SELECT file_id, prn, datetime, rec_no, slip, repaired FROM bin_repaired_bands WHERE band = 1
