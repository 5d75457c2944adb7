-- One row per tract row and failed validation rule.
SELECT CensusTract, released_at, source_file, sheet_row, 'suppressed_count' AS reason
FROM food_access_tracts WHERE Pop2010 < 0 OR OHU2010 < 0
UNION ALL
SELECT CensusTract, released_at, source_file, sheet_row, 'untrimmed_name' AS reason
FROM food_access_tracts WHERE State <> regexp_replace(State, '^\s+|\s+$', '', 'g')
