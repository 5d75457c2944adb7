-- Variant modelling table: unpruned health joined, label added after the join (missing rate gives 0).
WITH rollup AS (
  SELECT State AS NAME, SUM(Pop2010)::BIGINT AS Pop2010, SUM(OHU2010)::BIGINT AS OHU2010, SUM(Urban)::DOUBLE / COUNT(Urban) AS Urban, SUM(GroupQuartersFlag)::DOUBLE / COUNT(GroupQuartersFlag) AS GroupQuartersFlag, SUM(LILATracts_1And10)::DOUBLE / COUNT(LILATracts_1And10) AS LILATracts_1And10, SUM(LILATracts_halfAnd10)::DOUBLE / COUNT(LILATracts_halfAnd10) AS LILATracts_halfAnd10, SUM(LILATracts_1And20)::DOUBLE / COUNT(LILATracts_1And20) AS LILATracts_1And20, SUM(LILATracts_Vehicle)::DOUBLE / COUNT(LILATracts_Vehicle) AS LILATracts_Vehicle, SUM(HUNVFlag)::DOUBLE / COUNT(HUNVFlag) AS HUNVFlag, SUM(LowIncomeTracts)::DOUBLE / COUNT(LowIncomeTracts) AS LowIncomeTracts, SUM(LA1and10)::DOUBLE / COUNT(LA1and10) AS LA1and10, SUM(LAhalfand10)::DOUBLE / COUNT(LAhalfand10) AS LAhalfand10, SUM(LA1and20)::DOUBLE / COUNT(LA1and20) AS LA1and20, SUM(LATracts_half)::DOUBLE / COUNT(LATracts_half) AS LATracts_half, SUM(LATracts1)::DOUBLE / COUNT(LATracts1) AS LATracts1, SUM(LATracts10)::DOUBLE / COUNT(LATracts10) AS LATracts10, SUM(LATracts20)::DOUBLE / COUNT(LATracts20) AS LATracts20, SUM(LATractsVehicle_20)::DOUBLE / COUNT(LATractsVehicle_20) AS LATractsVehicle_20
  FROM food_access_tracts WHERE State IS NOT NULL GROUP BY State),
survey AS (
  SELECT NAME, GEO_ID, C01_001E::BIGINT AS C01_001E, C01_001M, C01_006E::BIGINT AS C01_006E, C01_006M,
         C02_002E::DOUBLE AS C02_002E, C02_009E::DOUBLE AS C02_009E, C02_012E::DOUBLE AS C02_012E,
         C03_015E::BIGINT AS C03_015E, C03_015M, C06_040E::BIGINT AS C06_040E, C07_051E::DOUBLE AS C07_051E
  FROM area_survey WHERE GEO_ID IS DISTINCT FROM 'Geography')
SELECT r.*, s.* EXCLUDE (NAME), h.* EXCLUDE (NAME),
       (CASE WHEN h.Obesity IS NOT NULL AND NOT isnan(h.Obesity) AND h.Obesity >= 30 THEN 1 ELSE 0 END)::INTEGER AS Obese
FROM rollup r JOIN survey s ON r.NAME = s.NAME JOIN health_outcomes h ON r.NAME = h.NAME
