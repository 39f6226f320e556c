-- The recordings that are matched to a station.
-- uses: recording_station_match
SELECT file_id, station_id, code, lat, lon FROM recording_station_match WHERE status = 'matched'
