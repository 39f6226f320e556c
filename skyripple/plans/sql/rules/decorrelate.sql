-- input: file_id, prn, minbin, pos, snr1. Gives n, lag_samples and tau per minute, by direct sums.
WITH minutes AS (
    SELECT file_id, prn, minbin, count(snr1) AS n, min(snr1) = max(snr1) AS frozen,
        list(pow(10, snr1 / 10) ORDER BY pos) FILTER (snr1 IS NOT NULL) AS powers,
        avg(pow(10, snr1 / 10)) AS mean
    FROM input GROUP BY ALL
), swings AS (
    SELECT *, [power - mean FOR power IN powers] AS x FROM minutes WHERE NOT frozen
), crossings AS (
    SELECT file_id, prn, minbin, min(k) AS k
    FROM (SELECT file_id, prn, minbin, n, x, unnest(range(1, n)) AS k FROM swings)
    WHERE list_dot_product(x[1:n - k], x[k + 1:n]) / list_dot_product(x, x) < exp(-1)
    GROUP BY ALL
)
SELECT file_id, prn, minbin, n, if(n >= 10, coalesce(k, n - 1), NULL) AS lag_samples,
    lag_samples * if(n > 700, 20e0, 10e0) AS tau
FROM minutes LEFT JOIN crossings USING (file_id, prn, minbin)
