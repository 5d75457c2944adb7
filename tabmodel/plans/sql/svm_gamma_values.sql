-- needs: modelling_table
-- RBF widths from the pooled variance of all training feature cells.
WITH k AS (SELECT *, NAME || ':' || OBJECTID::VARCHAR AS rk FROM modelling_table),
o AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || rk), rk) AS pos, count(*) OVER () AS n FROM k),
s AS (SELECT *, pos <= ceil(0.2 * n) AS is_test FROM o),
v AS (SELECT var_pop(x) AS pv FROM (SELECT unnest([Pop2010::DOUBLE, OHU2010::DOUBLE, Urban::DOUBLE, GroupQuartersFlag::DOUBLE, LILATracts_1And10::DOUBLE, LILATracts_halfAnd10::DOUBLE, LILATracts_1And20::DOUBLE, LILATracts_Vehicle::DOUBLE, HUNVFlag::DOUBLE, LowIncomeTracts::DOUBLE, LA1and10::DOUBLE, LAhalfand10::DOUBLE, LA1and20::DOUBLE, LATracts_half::DOUBLE, LATracts1::DOUBLE, LATracts10::DOUBLE, LATracts20::DOUBLE, LATractsVehicle_20::DOUBLE, C01_001E::DOUBLE, C01_006E::DOUBLE, C02_002E::DOUBLE, C02_009E::DOUBLE, C02_012E::DOUBLE, C03_015E::DOUBLE, C06_040E::DOUBLE, C07_051E::DOUBLE, OBJECTID::DOUBLE, Diabetes::DOUBLE, PhysicalInactivity::DOUBLE, FoodInsecurity::DOUBLE, Population::DOUBLE, Shape__Area::DOUBLE, Shape__Length::DOUBLE]) AS x FROM s WHERE NOT is_test))
SELECT 33 AS d, pv AS pooled_variance, CASE WHEN pv = 0 THEN 1.0 ELSE 1.0 / (33 * pv) END AS gamma_scale, 1.0 / 33 AS gamma_auto FROM v
