-- Survey as stored without the columns that hold nulls (C04_020E and C06_040M on this data).
SELECT * EXCLUDE (C04_020E, C06_040M) FROM area_survey
