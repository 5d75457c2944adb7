-- One row per tract: the revision with the greatest released_at.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CensusTract ORDER BY released_at DESC) AS _rn
  FROM food_access_tracts)
WHERE _rn = 1
