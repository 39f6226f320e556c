SELECT log_id, line_no,
    TIMESTAMPTZ '1980-01-06 00:00:00+00'
        + to_microseconds(f[2]::BIGINT * 604800000000 + CAST(f[1] * 1e6 AS BIGINT)) AS datetime,
    f[2]::INT AS wn, f[1] AS tow, nullif(texts[3], '') AS svid, nullif(texts[4], '') AS sig,
    f[6] AS pr, f[7] AS phase, f[9] AS snr
FROM (SELECT *, string_split(line, ',') AS texts, {numbers} AS f FROM signal_lines)
WHERE line_no NOT IN (0, 1) AND f[1] IS NOT NULL AND f[2] = floor(f[2])
