-- Tract table without the County column.
SELECT * EXCLUDE (County) FROM food_access_tracts
