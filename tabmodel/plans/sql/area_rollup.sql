-- Area roll-up of food-access tracts: counts summed, 0/1 flags averaged per area as stored.
SELECT State, SUM(Pop2010)::BIGINT AS Pop2010, SUM(OHU2010)::BIGINT AS OHU2010, SUM(Urban)::DOUBLE / COUNT(Urban) AS Urban, SUM(GroupQuartersFlag)::DOUBLE / COUNT(GroupQuartersFlag) AS GroupQuartersFlag, SUM(LILATracts_1And10)::DOUBLE / COUNT(LILATracts_1And10) AS LILATracts_1And10, SUM(LILATracts_halfAnd10)::DOUBLE / COUNT(LILATracts_halfAnd10) AS LILATracts_halfAnd10, SUM(LILATracts_1And20)::DOUBLE / COUNT(LILATracts_1And20) AS LILATracts_1And20, SUM(LILATracts_Vehicle)::DOUBLE / COUNT(LILATracts_Vehicle) AS LILATracts_Vehicle, SUM(HUNVFlag)::DOUBLE / COUNT(HUNVFlag) AS HUNVFlag, SUM(LowIncomeTracts)::DOUBLE / COUNT(LowIncomeTracts) AS LowIncomeTracts, SUM(LA1and10)::DOUBLE / COUNT(LA1and10) AS LA1and10, SUM(LAhalfand10)::DOUBLE / COUNT(LAhalfand10) AS LAhalfand10, SUM(LA1and20)::DOUBLE / COUNT(LA1and20) AS LA1and20, SUM(LATracts_half)::DOUBLE / COUNT(LATracts_half) AS LATracts_half, SUM(LATracts1)::DOUBLE / COUNT(LATracts1) AS LATracts1, SUM(LATracts10)::DOUBLE / COUNT(LATracts10) AS LATracts10, SUM(LATracts20)::DOUBLE / COUNT(LATracts20) AS LATracts20, SUM(LATractsVehicle_20)::DOUBLE / COUNT(LATractsVehicle_20) AS LATractsVehicle_20
FROM food_access_tracts
WHERE State IS NOT NULL
GROUP BY State
