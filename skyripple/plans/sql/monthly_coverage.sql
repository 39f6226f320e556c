-- The exact counts that the coverage sketch estimates.
-- uses: samples
SELECT prn[1] AS constellation, period, count(*) AS n_samples,
    count(DISTINCT (prn, epoch_us(datetime) // 1000000)) AS satellite_seconds
FROM (
    SELECT *, unnest([strftime(datetime AT TIME ZONE 'UTC', '%Y-%m'), 'all']) AS period
    FROM samples WHERE snr1 IS NOT NULL
) GROUP BY ALL
