-- uses: matched_minutes
SELECT station_id, date_trunc('month', minbin AT TIME ZONE 'UTC')::DATE AS month_start,
    row_number() OVER (
        PARTITION BY station_id, month_start ORDER BY s4 DESC, minbin, prn, file_id)::INT AS place,
    file_id, minbin, prn, s4, sig_phi_l1, elev
FROM matched_minutes WHERE s4 IS NOT NULL AND n_samples > 1190 AND elev > 20 AND elev <= 90
QUALIFY place <= 10
