-- The commercial minute exports with numeric phase indices and null for missing values.
SELECT station_id, minbin, prn,
    if(isfinite(elevation), elevation, NULL) AS elevation,
    if(isfinite(azimuth), azimuth, NULL) AS azimuth,
    parsed[1] AS phi60_1, parsed[2] AS phi60_2,
    if(isfinite(s4l1), s4l1, NULL) AS s4l1, if(isfinite(total_s4_1), total_s4_1, NULL) AS total_s4_1
FROM (SELECT *, [phi60_1, phi60_2] AS texts, {numbers} AS parsed FROM ref_minutes)
