-- uses: repaired_bands
WITH input AS MATERIALIZED (SELECT series, pos, fs, repaired AS x FROM repaired_bands),
bands AS (SELECT * FROM repaired_bands LEFT JOIN {highpass} USING (series, pos) WHERE NOT filled)
SELECT file_id, rec_no, prn,
    max(filtered) FILTER (band = 1) AS detrended_cph1,
    max(filtered) FILTER (band = 2) AS detrended_cph2,
    max(filtered) FILTER (band = 3) AS detrended_cph3,
    count(*) FILTER (slip AND band = 1) > 0 AS cycleslips_cph1,
    count(*) FILTER (slip AND band = 2) > 0 AS cycleslips_cph2,
    count(*) FILTER (slip AND band = 3) > 0 AS cycleslips_cph3
FROM samples LEFT JOIN bands USING (file_id, rec_no, prn) GROUP BY ALL
