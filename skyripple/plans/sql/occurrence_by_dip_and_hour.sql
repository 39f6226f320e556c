-- uses: station_enriched_minutes
SELECT CAST(floor(dip0 / 10) * 10 AS INT) AS dip_band,
    month(solar)::INT AS local_month, hour(solar)::INT AS local_hour,
    count(*) AS n_minutes, count(DISTINCT station_id) AS n_stations,
    count(*) FILTER (s4 > 0.2) AS n_disturbed, avg(CAST(s4 > 0.2 AS INT)) AS occurrence,
    median(s4) AS s4_median, median(sig_phi_l1) AS sig_phi_median
FROM (
    SELECT DISTINCT *, make_timestamp(epoch_us(minbin) + CAST(240e6 * lon0 AS BIGINT)) AS solar
    FROM station_enriched_minutes WHERE elev > 20 AND elev <= 90
) GROUP BY ALL
