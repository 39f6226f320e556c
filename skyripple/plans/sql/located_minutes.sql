-- The distinct minute rows that have a pierce point.
-- uses: clean_minutes, named_positions
WITH input AS (
    SELECT DISTINCT * FROM clean_minutes JOIN named_positions USING (file_id)
    WHERE azim IS NOT NULL AND elev BETWEEN 0 AND 90 AND lat IS NOT NULL
)
SELECT * FROM {pierce}
