-- Residents of low-income tracts with low access to food, by county, by area and overall.
WITH tracts AS (
  SELECT *, greatest(Pop2010, 0) AS people FROM (
    SELECT *, row_number() OVER (PARTITION BY CensusTract ORDER BY released_at DESC) AS _rn
    FROM food_access_tracts)
  WHERE _rn = 1),
levels AS (
  SELECT 'county' AS level, State, County, * EXCLUDE (State, County) FROM tracts
  UNION ALL SELECT 'area', State, NULL, * EXCLUDE (State, County) FROM tracts
  UNION ALL SELECT 'all', NULL, NULL, * EXCLUDE (State, County) FROM tracts)
SELECT level, State, County, count(*) AS n_tracts, count_if(Pop2010 < 0)::BIGINT AS n_suppressed,
  sum(people)::BIGINT AS residents,
  sum(if(LILATracts_1And10 = 1, people, 0))::BIGINT AS residents_1_and_10,
  sum(if(LILATracts_halfAnd10 = 1, people, 0))::BIGINT AS residents_half_and_10,
  sum(if(LILATracts_1And20 = 1, people, 0))::BIGINT AS residents_1_and_20,
  sum(if(LILATracts_Vehicle = 1, people, 0))::BIGINT AS residents_vehicle,
  sum(if(LILATracts_1And10 = 1, people, 0)) / nullif(sum(people), 0) AS share_1_and_10
FROM levels GROUP BY ALL
