-- The records of identified satellites, with their place in the series.
-- uses: labelled_records
SELECT *, row_number() OVER (PARTITION BY file_id, prn ORDER BY rec_no) AS pos
FROM labelled_records WHERE prn != 'R255'
