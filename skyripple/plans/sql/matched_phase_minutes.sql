-- The phase indices and first elevation of the minutes of matched files.
-- uses: sigma_phi_by_minute, matched_files
SELECT *
FROM (SELECT file_id, prn, minbin, arg_min(elev, rec_no) AS elev FROM samples GROUP BY ALL)
JOIN sigma_phi_by_minute USING (file_id, prn, minbin) JOIN matched_files USING (file_id)
