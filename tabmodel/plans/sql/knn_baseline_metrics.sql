-- needs: modelling_table
-- Holdout accuracy, precision, recall and exact AUC of the five-neighbour majority vote.
WITH k AS (SELECT *, NAME || ':' || OBJECTID::VARCHAR AS rk FROM modelling_table),
o AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || rk), rk) AS pos, count(*) OVER () AS n FROM k),
s AS (SELECT *, pos <= ceil(0.2 * n) AS is_test FROM o),
d AS (SELECT q.NAME, q.OBJECTID, q.Obese, q.rk AS qrk, t.NAME AS tname, t.OBJECTID AS tobj, t.rk AS trk,
             t.Obese AS tl, sqrt((q.Pop2010::DOUBLE - t.Pop2010::DOUBLE) * (q.Pop2010::DOUBLE - t.Pop2010::DOUBLE) + (q.OHU2010::DOUBLE - t.OHU2010::DOUBLE) * (q.OHU2010::DOUBLE - t.OHU2010::DOUBLE) + (q.Urban::DOUBLE - t.Urban::DOUBLE) * (q.Urban::DOUBLE - t.Urban::DOUBLE) + (q.GroupQuartersFlag::DOUBLE - t.GroupQuartersFlag::DOUBLE) * (q.GroupQuartersFlag::DOUBLE - t.GroupQuartersFlag::DOUBLE) + (q.LILATracts_1And10::DOUBLE - t.LILATracts_1And10::DOUBLE) * (q.LILATracts_1And10::DOUBLE - t.LILATracts_1And10::DOUBLE) + (q.LILATracts_halfAnd10::DOUBLE - t.LILATracts_halfAnd10::DOUBLE) * (q.LILATracts_halfAnd10::DOUBLE - t.LILATracts_halfAnd10::DOUBLE) + (q.LILATracts_1And20::DOUBLE - t.LILATracts_1And20::DOUBLE) * (q.LILATracts_1And20::DOUBLE - t.LILATracts_1And20::DOUBLE) + (q.LILATracts_Vehicle::DOUBLE - t.LILATracts_Vehicle::DOUBLE) * (q.LILATracts_Vehicle::DOUBLE - t.LILATracts_Vehicle::DOUBLE) + (q.HUNVFlag::DOUBLE - t.HUNVFlag::DOUBLE) * (q.HUNVFlag::DOUBLE - t.HUNVFlag::DOUBLE) + (q.LowIncomeTracts::DOUBLE - t.LowIncomeTracts::DOUBLE) * (q.LowIncomeTracts::DOUBLE - t.LowIncomeTracts::DOUBLE) + (q.LA1and10::DOUBLE - t.LA1and10::DOUBLE) * (q.LA1and10::DOUBLE - t.LA1and10::DOUBLE) + (q.LAhalfand10::DOUBLE - t.LAhalfand10::DOUBLE) * (q.LAhalfand10::DOUBLE - t.LAhalfand10::DOUBLE) + (q.LA1and20::DOUBLE - t.LA1and20::DOUBLE) * (q.LA1and20::DOUBLE - t.LA1and20::DOUBLE) + (q.LATracts_half::DOUBLE - t.LATracts_half::DOUBLE) * (q.LATracts_half::DOUBLE - t.LATracts_half::DOUBLE) + (q.LATracts1::DOUBLE - t.LATracts1::DOUBLE) * (q.LATracts1::DOUBLE - t.LATracts1::DOUBLE) + (q.LATracts10::DOUBLE - t.LATracts10::DOUBLE) * (q.LATracts10::DOUBLE - t.LATracts10::DOUBLE) + (q.LATracts20::DOUBLE - t.LATracts20::DOUBLE) * (q.LATracts20::DOUBLE - t.LATracts20::DOUBLE) + (q.LATractsVehicle_20::DOUBLE - t.LATractsVehicle_20::DOUBLE) * (q.LATractsVehicle_20::DOUBLE - t.LATractsVehicle_20::DOUBLE) + (q.C01_001E::DOUBLE - t.C01_001E::DOUBLE) * (q.C01_001E::DOUBLE - t.C01_001E::DOUBLE) + (q.C01_006E::DOUBLE - t.C01_006E::DOUBLE) * (q.C01_006E::DOUBLE - t.C01_006E::DOUBLE) + (q.C02_002E::DOUBLE - t.C02_002E::DOUBLE) * (q.C02_002E::DOUBLE - t.C02_002E::DOUBLE) + (q.C02_009E::DOUBLE - t.C02_009E::DOUBLE) * (q.C02_009E::DOUBLE - t.C02_009E::DOUBLE) + (q.C02_012E::DOUBLE - t.C02_012E::DOUBLE) * (q.C02_012E::DOUBLE - t.C02_012E::DOUBLE) + (q.C03_015E::DOUBLE - t.C03_015E::DOUBLE) * (q.C03_015E::DOUBLE - t.C03_015E::DOUBLE) + (q.C06_040E::DOUBLE - t.C06_040E::DOUBLE) * (q.C06_040E::DOUBLE - t.C06_040E::DOUBLE) + (q.C07_051E::DOUBLE - t.C07_051E::DOUBLE) * (q.C07_051E::DOUBLE - t.C07_051E::DOUBLE) + (q.OBJECTID::DOUBLE - t.OBJECTID::DOUBLE) * (q.OBJECTID::DOUBLE - t.OBJECTID::DOUBLE) + (q.Diabetes::DOUBLE - t.Diabetes::DOUBLE) * (q.Diabetes::DOUBLE - t.Diabetes::DOUBLE) + (q.PhysicalInactivity::DOUBLE - t.PhysicalInactivity::DOUBLE) * (q.PhysicalInactivity::DOUBLE - t.PhysicalInactivity::DOUBLE) + (q.FoodInsecurity::DOUBLE - t.FoodInsecurity::DOUBLE) * (q.FoodInsecurity::DOUBLE - t.FoodInsecurity::DOUBLE) + (q.Population::DOUBLE - t.Population::DOUBLE) * (q.Population::DOUBLE - t.Population::DOUBLE) + (q.Shape__Area::DOUBLE - t.Shape__Area::DOUBLE) * (q.Shape__Area::DOUBLE - t.Shape__Area::DOUBLE) + (q.Shape__Length::DOUBLE - t.Shape__Length::DOUBLE) * (q.Shape__Length::DOUBLE - t.Shape__Length::DOUBLE)) AS dist
      FROM s q JOIN s t ON q.is_test AND NOT t.is_test),
r AS (SELECT *, row_number() OVER (PARTITION BY qrk ORDER BY dist, trk) AS rnk FROM d),
p AS (SELECT NAME, OBJECTID, Obese, avg(tl) AS probability,
             CASE WHEN avg(tl) > 0.5 THEN 1 ELSE 0 END AS prediction
      FROM r WHERE rnk <= 5 GROUP BY NAME, OBJECTID, Obese),
cm AS (SELECT sum(CASE WHEN Obese = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
              sum(CASE WHEN Obese = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
              sum(CASE WHEN Obese = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS fn,
              sum(CASE WHEN Obese = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS tn FROM p),
sc AS (SELECT probability, sum(Obese) AS pos, sum(1 - Obese) AS neg FROM p GROUP BY probability),
cu AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM sc),
au AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM cu)
SELECT (tp + tn)::DOUBLE / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       auc
FROM cm, au
