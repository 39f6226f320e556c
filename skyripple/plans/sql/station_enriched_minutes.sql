-- uses: clean_minutes, matched_files
SELECT * FROM (
    SELECT m.*, station_id, f.code, lat AS lat0, lon AS lon0,
        degrees(atan(0.5 * tan(radians(if(isfinite(inclination), inclination, NULL))))) AS dip0
    FROM clean_minutes m JOIN matched_files f USING (file_id) JOIN stations USING (station_id)
) WHERE COLUMNS(*) IS NOT NULL
