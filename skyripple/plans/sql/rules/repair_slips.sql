-- input: as for find_slips. Adds slip, n_slips, given_up and repaired.
WITH neighbours AS (
    SELECT *,
        count(*) OVER (PARTITION BY series) AS n,
        CAST(count_if(slip) OVER (PARTITION BY series) AS BIGINT) AS n_slips,
        n > 10 AND 5 * n_slips > n AS given_up,
        last_value(if(slip, NULL, pos) IGNORE NULLS) OVER forth AS pos_a,
        last_value(if(slip, NULL, step) IGNORE NULLS) OVER forth AS step_a,
        last_value(if(slip, NULL, pos) IGNORE NULLS) OVER back AS pos_b,
        last_value(if(slip, NULL, step) IGNORE NULLS) OVER back AS step_b
    FROM {find_slips}
    WINDOW forth AS (PARTITION BY series ORDER BY pos),
        back AS (PARTITION BY series ORDER BY pos DESC)
)
SELECT *,
    if(given_up OR y IS NULL, y, first_value(y) OVER forth + sum(coalesce(
        step_a + (step_b - step_a) * (pos - pos_a) / nullif(pos_b - pos_a, 0), step_a, step_b
    )) OVER forth) AS repaired
FROM neighbours
WINDOW forth AS (PARTITION BY series ORDER BY pos)
