-- input: series, pos (from 1), x, fs. Gives series, pos and filtered, by running the three
-- second-order sections sample by sample in transposed direct form II.
WITH RECURSIVE sections AS (
    SELECT series, 2 * any_value(fs) AS k, 0.2 * pi() AS w,
        [struct_pack(
            b := k * k / (k * k + a * w * k + w * w),
            a1 := (2 * w * w - 2 * k * k) / (k * k + a * w * k + w * w),
            a2 := (k * k - a * w * k + w * w) / (k * k + a * w * k + w * w)
        ) FOR a IN [sqrt(2 + sqrt(3)), sqrt(2), sqrt(2 - sqrt(3))]] AS f
    FROM input GROUP BY series
), state (series, pos, f1, f2, f3, y1, y2, y3, p1, p2, p3, q1, q2, q3) AS (
    SELECT series, 0::BIGINT, f[1], f[2], f[3], 0e0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0
    FROM sections
    UNION ALL
    SELECT s.series, i.pos, f1, f2, f3,
        f1.b * x + p1 AS out1, f2.b * out1 + p2 AS out2, f3.b * out2 + p3 AS out3,
        q1 - 2 * f1.b * x - f1.a1 * out1,
        q2 - 2 * f2.b * out1 - f2.a1 * out2,
        q3 - 2 * f3.b * out2 - f3.a1 * out3,
        f1.b * x - f1.a2 * out1, f2.b * out1 - f2.a2 * out2, f3.b * out2 - f3.a2 * out3
    FROM state s JOIN input i ON i.series = s.series AND i.pos = s.pos + 1
    WHERE x IS NOT NULL
)
SELECT series, pos, y3 AS filtered FROM state WHERE pos > 0
