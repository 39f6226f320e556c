-- uses: tracks
WITH RECURSIVE numbered AS (
    SELECT *, count(*) FILTER (snr IS NULL) OVER (PARTITION BY series ORDER BY datetime) AS gaps
    FROM tracks
), runs AS (
    SELECT series, datetime, snr, tan(0.15 * pi()) AS k,
        dense_rank() OVER (ORDER BY series, gaps) AS run,
        row_number() OVER (PARTITION BY series, gaps ORDER BY datetime) AS pos,
        count(*) OVER (PARTITION BY series, gaps) AS n
    FROM numbered WHERE snr IS NOT NULL
), forth (run, pos, n, k, x, h) AS (
    SELECT run, pos, n, k, snr, 0e0 FROM runs WHERE pos = 1 AND n > 600
    UNION ALL
    SELECT r.run, r.pos, r.n, r.k, snr, (snr - x + (1 - r.k) * h) / (1 + r.k)
    FROM forth f JOIN runs r ON r.run = f.run AND r.pos = f.pos + 1
), back (run, pos, x, h) AS (
    SELECT run, pos, h, 0e0 FROM forth WHERE pos = n
    UNION ALL
    SELECT f.run, f.pos, f.h, (f.h - b.x + (1 - k) * b.h) / (1 + k)
    FROM back b JOIN forth f ON f.run = b.run AND f.pos = b.pos - 1
)
SELECT log_id, svid, sig, datetime, n AS segment_length,
    t.snr + 11 * coalesce(h, t.snr) AS equalized
FROM tracks t LEFT JOIN runs USING (series, datetime) LEFT JOIN back USING (run, pos)
