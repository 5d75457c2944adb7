-- Survey as stored without the columns holding the '(X)' marker (C02_002M and C02_012M on this data).
SELECT * EXCLUDE (C02_002M, C02_012M) FROM area_survey
