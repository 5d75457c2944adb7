-- needs: modelling_table
-- Key, numeric features without the label and its source, then the label.
SELECT NAME, Pop2010, OHU2010, Urban, GroupQuartersFlag, LILATracts_1And10, LILATracts_halfAnd10, LILATracts_1And20, LILATracts_Vehicle, HUNVFlag, LowIncomeTracts, LA1and10, LAhalfand10, LA1and20, LATracts_half, LATracts1, LATracts10, LATracts20, LATractsVehicle_20, C01_001E, C01_006E, C02_002E, C02_009E, C02_012E, C03_015E, C06_040E, C07_051E, OBJECTID, Diabetes, PhysicalInactivity, FoodInsecurity, Population, Shape__Area, Shape__Length, Obese AS label FROM modelling_table
