-- uses: labelled_records
SELECT * FROM labelled_records WHERE prn IS DISTINCT FROM 'R255'
