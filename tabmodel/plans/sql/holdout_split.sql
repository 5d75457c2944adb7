-- needs: modelling_table
-- Seeded holdout: the first ceil(0.2 n) rows in order of md5('42:' || rk), then rk.
WITH k AS (SELECT *, NAME || ':' || OBJECTID::VARCHAR AS rk FROM modelling_table),
o AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || rk), rk) AS pos, count(*) OVER () AS n FROM k),
s AS (SELECT *, pos <= ceil(0.2 * n) AS is_test FROM o)
SELECT NAME, OBJECTID, Obese, is_test FROM s
