SELECT DISTINCT path,
    CASE WHEN path ILIKE '%.bin.zip' THEN 'binzip' WHEN path ILIKE '%.bin' THEN 'bin'
        WHEN path ILIKE '%.pq' OR path ILIKE '%.parquet'
        THEN coalesce(nullif(regexp_extract(lower(path), '_(lvl[0-3])\.[a-z]+$', 1), ''), 'pq')
    END AS kind,
    coalesce(kind IN ('bin', 'binzip', 'lvl0'), false) AS accepted,
    nullif(regexp_extract(path, '_(v[0-9]+)', 1), '') AS version,
    if(path LIKE '%.bin' OR path LIKE '%.bin.zip',
        regexp_replace(regexp_replace(path, '^raw/', 'out/'), '\.bin(\.zip)?$', '_lvl0.pq'),
        NULL) AS lvl0_path,
    replace(if(kind = 'lvl0', path, lvl0_path), '_lvl0', '_lvl3') AS lvl3_path
FROM archive_listing
