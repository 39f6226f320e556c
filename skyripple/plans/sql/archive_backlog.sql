WITH inputs AS (
    SELECT regexp_replace(path[5:], '\.bin(\.zip)?$', '') AS stem, max(size_bytes) AS size,
        true AS listed
    FROM archive_listing WHERE path LIKE 'raw/%.bin' OR path LIKE 'raw/%.bin.zip' GROUP BY ALL
), outputs AS (
    SELECT path[5:-9] AS stem, list(path[-4]) AS levels
    FROM archive_listing WHERE regexp_full_match(path, '(?s)out/.*_lvl[023]\.pq') GROUP BY ALL
), stems AS (
    SELECT *, listed AND NOT coalesce('0' IN levels, false) AS pending
    FROM inputs FULL JOIN outputs USING (stem)
)
SELECT split_part(stem, '/', 1) AS receiver, count(listed) AS n_inputs,
    count(listed) FILTER ('0' IN levels) AS n_lvl0,
    count(listed) FILTER ('2' IN levels) AS n_lvl2,
    count(listed) FILTER ('3' IN levels) AS n_lvl3,
    count(*) FILTER (pending) AS n_pending,
    coalesce(sum(size) FILTER (pending), 0)::BIGINT AS pending_bytes,
    count(*) - count(listed) AS n_orphans
FROM stems GROUP BY ALL
