-- needs: modelling_table
-- Five unshuffled stratified folds in row-key order.
WITH k AS (SELECT NAME, OBJECTID, Obese, NAME || ':' || OBJECTID::VARCHAR AS rk FROM modelling_table),
c AS (SELECT Obese, min(rk) AS first_rk, count(*) AS m FROM k GROUP BY Obese),
co AS (SELECT Obese, m, coalesce(sum(m) OVER (ORDER BY first_rk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM c),
g AS (SELECT Obese, m, o, r.range::BIGINT AS f FROM co CROSS JOIN range(5) r),
h AS (SELECT Obese, f, o, m, o + ((f - o) % 5 + 5) % 5 AS j0 FROM g),
fs AS (SELECT Obese, f, CASE WHEN j0 >= o + m THEN 0 ELSE (o + m - 1 - j0) // 5 + 1 END AS sz FROM h),
fe AS (SELECT Obese, f, sum(sz) OVER (PARTITION BY Obese ORDER BY f) AS fend FROM fs),
p AS (SELECT k.*, row_number() OVER (PARTITION BY Obese ORDER BY rk) - 1 AS i FROM k)
SELECT p.NAME, p.OBJECTID, p.Obese,
       (SELECT min(f) FROM fe WHERE fe.Obese = p.Obese AND p.i < fe.fend)::INTEGER AS fold
FROM p
