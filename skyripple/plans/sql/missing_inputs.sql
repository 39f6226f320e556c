-- uses: file_inventory
SELECT path, version, lvl0_path AS output_path FROM file_inventory
WHERE regexp_full_match(path, 'raw/[^/]*/[^/]*\.bin\.zip') AND version IN ('v324', 'v325', 'v326')
    AND lvl0_path NOT IN (SELECT path FROM archive_listing)
