-- uses: samples
WITH measurements AS (
    SELECT file_id, prn, minbin, rec_no, COLUMNS('^(elev|azim|snr.|cph.|rng.)$')::DOUBLE
    FROM samples
)
SELECT file_id, prn, minbin, method,
    CASE method
        WHEN 'first' THEN arg_min(COLUMNS('^(elev|azim|snr.|cph.|rng.)$'), rec_no)
        WHEN 'last' THEN arg_max(COLUMNS('^(elev|azim|snr.|cph.|rng.)$'), rec_no)
        WHEN 'mean' THEN avg(COLUMNS('^(elev|azim|snr.|cph.|rng.)$'))
        WHEN 'median' THEN median(COLUMNS('^(elev|azim|snr.|cph.|rng.)$'))
        WHEN 'min' THEN min(COLUMNS('^(elev|azim|snr.|cph.|rng.)$'))
        WHEN 'max' THEN max(COLUMNS('^(elev|azim|snr.|cph.|rng.)$'))
    END
FROM (
    SELECT *, unnest(['first', 'last', 'mean', 'median', 'min', 'max']) AS method FROM measurements
) GROUP BY file_id, prn, minbin, method
