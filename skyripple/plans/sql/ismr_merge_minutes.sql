-- uses: clean_exports, ismr_ingest
SELECT station_id, minbin, prn, elevation, azimuth, phi60_1, phi60_2, s4l1, total_s4_1, source
FROM (
    SELECT *, 'export' AS source FROM clean_exports
    UNION ALL BY NAME
    SELECT *, time_bucket(INTERVAL 1 MINUTE, datetime) AS minbin, 'log' AS source FROM ismr_ingest
) WHERE prn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, minbin, prn ORDER BY
    log_id DESC NULLS LAST, line_no DESC, phi60_1 DESC NULLS LAST, phi60_2 DESC NULLS LAST,
    s4l1 DESC NULLS LAST, total_s4_1 DESC NULLS LAST, elevation DESC NULLS LAST,
    azimuth DESC NULLS LAST) = 1
