-- uses: pair_agreement
SELECT log_id, minbin, count(*) AS n_candidates, first(svid ORDER BY r2 DESC, svid) AS svid,
    max(r2) AS r2
FROM pair_agreement WHERE r2 IS NOT NULL GROUP BY ALL
