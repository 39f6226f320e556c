-- The distinct minute rows of matched files.
-- uses: clean_minutes, matched_files
SELECT DISTINCT * FROM clean_minutes JOIN matched_files USING (file_id)
