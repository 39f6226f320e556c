-- The first sample of each satellite and epoch.
-- uses: samples
SELECT * EXCLUDE (pos) FROM samples
QUALIFY row_number() OVER (PARTITION BY file_id, prn, datetime ORDER BY rec_no) = 1
