WITH lines AS (
    SELECT log_id, line_no, station_id, string_split(line, ',') AS texts, {numbers} AS f,
        [f[n] * f[n] - f[n + 1] * f[n + 1] FOR n IN [8, 33, 47]] AS squares
    FROM ismr_lines
)
SELECT log_id, line_no, station_id,
    TIMESTAMPTZ '1980-01-06 00:00:00+00'
        + to_microseconds(f[1]::BIGINT * 604800000000 + ((f[2] - 60) * 1e6)::BIGINT) AS datetime,
    letter || printf('%02d', f[3]::INT - shift) AS prn, f[6] AS elevation, f[5] AS azimuth,
    f[14] AS phi60_1, f[39] AS phi60_2, f[8] AS total_s4_1,
    sqrt(if(squares[1] < 0, 0, squares[1])) AS s4l1,
    sqrt(if(squares[2] < 0, 0, squares[2])) AS s4l2,
    sqrt(if(squares[3] < 0, 0, squares[3])) AS s4l3
FROM lines LEFT JOIN (VALUES
    (1, 37, 'G', 0), (38, 61, 'R', 37), (63, 68, 'R', 38), (71, 106, 'E', 70), (120, 140, 'S', 100),
    (141, 180, 'C', 140), (181, 187, 'J', 180), (198, 215, 'J', 157), (223, 245, 'J', 180)
) ranges (low, high, letter, shift) ON f[3] BETWEEN low AND high
WHERE f[1] = floor(f[1]) AND f[2] IS NOT NULL AND f[3] = floor(f[3])
