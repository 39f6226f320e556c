-- uses: located_minutes
SELECT file_id, minbin, prn, ipp_lat, ipp_lon FROM located_minutes
