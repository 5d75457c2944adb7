-- needs: modelling_table
-- Pearson correlation of each numeric column with Obese, ranked descending (nulls last, ties by name).
WITH base AS (SELECT Obese::DOUBLE AS _y, Pop2010::DOUBLE AS Pop2010, OHU2010::DOUBLE AS OHU2010, Urban::DOUBLE AS Urban, GroupQuartersFlag::DOUBLE AS GroupQuartersFlag, LILATracts_1And10::DOUBLE AS LILATracts_1And10, LILATracts_halfAnd10::DOUBLE AS LILATracts_halfAnd10, LILATracts_1And20::DOUBLE AS LILATracts_1And20, LILATracts_Vehicle::DOUBLE AS LILATracts_Vehicle, HUNVFlag::DOUBLE AS HUNVFlag, LowIncomeTracts::DOUBLE AS LowIncomeTracts, LA1and10::DOUBLE AS LA1and10, LAhalfand10::DOUBLE AS LAhalfand10, LA1and20::DOUBLE AS LA1and20, LATracts_half::DOUBLE AS LATracts_half, LATracts1::DOUBLE AS LATracts1, LATracts10::DOUBLE AS LATracts10, LATracts20::DOUBLE AS LATracts20, LATractsVehicle_20::DOUBLE AS LATractsVehicle_20, C01_001E::DOUBLE AS C01_001E, C01_006E::DOUBLE AS C01_006E, C02_002E::DOUBLE AS C02_002E, C02_009E::DOUBLE AS C02_009E, C02_012E::DOUBLE AS C02_012E, C03_015E::DOUBLE AS C03_015E, C06_040E::DOUBLE AS C06_040E, C07_051E::DOUBLE AS C07_051E, OBJECTID::DOUBLE AS OBJECTID, Obesity::DOUBLE AS Obesity, Diabetes::DOUBLE AS Diabetes, PhysicalInactivity::DOUBLE AS PhysicalInactivity, FoodInsecurity::DOUBLE AS FoodInsecurity, Population::DOUBLE AS Population, Shape__Area::DOUBLE AS Shape__Area, Shape__Length::DOUBLE AS Shape__Length, Obese::DOUBLE AS Obese FROM modelling_table),
u AS (UNPIVOT base ON COLUMNS(* EXCLUDE (_y)) INTO NAME column_name VALUE v),
c AS (SELECT column_name, corr(v, _y) AS r FROM u GROUP BY column_name),
n AS (SELECT column_name, CASE WHEN isnan(r) THEN NULL ELSE greatest(-1.0, least(1.0, r)) END AS corr FROM c)
SELECT (row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name))::INTEGER AS rank, column_name, corr FROM n
