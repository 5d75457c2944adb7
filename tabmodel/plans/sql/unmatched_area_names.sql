-- Names present in one source and absent, byte for byte, from another.
WITH t AS (SELECT State AS name, count(*) AS n FROM food_access_tracts GROUP BY State),
     s AS (SELECT NAME AS name, count(*) AS n FROM area_survey WHERE GEO_ID IS DISTINCT FROM 'Geography' GROUP BY NAME),
     h AS (SELECT NAME AS name, count(*) AS n FROM health_outcomes GROUP BY NAME),
     a AS (SELECT name FROM t UNION SELECT name FROM s UNION SELECT name FROM h),
     f AS (SELECT a.name, t.n AS nt, s.n AS ns, h.n AS nh,
                  t.n IS NOT NULL AS in_tracts, s.n IS NOT NULL AS in_survey, h.n IS NOT NULL AS in_health
           FROM a LEFT JOIN t USING (name) LEFT JOIN s USING (name) LEFT JOIN h USING (name))
SELECT 'tracts' AS source, name, nt::BIGINT AS n_rows, in_tracts, in_survey, in_health FROM f
WHERE in_tracts AND NOT (in_survey AND in_health)
UNION ALL
SELECT 'survey', name, ns::BIGINT, in_tracts, in_survey, in_health FROM f
WHERE in_survey AND NOT (in_tracts AND in_health)
UNION ALL
SELECT 'health', name, nh::BIGINT, in_tracts, in_survey, in_health FROM f
WHERE in_health AND NOT (in_tracts AND in_survey)
