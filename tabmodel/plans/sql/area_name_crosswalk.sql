WITH names AS (
    SELECT 'tracts' AS source, State AS name FROM food_access_tracts
    UNION ALL
    SELECT 'survey', NAME FROM area_survey WHERE GEO_ID IS DISTINCT FROM 'Geography'
    UNION ALL
    SELECT 'health', NAME FROM health_outcomes
), spelled AS (
    SELECT source, name, COUNT(*) AS n_rows,
           nfc_normalize(lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))) AS common_name
    FROM names WHERE name IS NOT NULL GROUP BY source, name
), shared AS (
    SELECT common_name, COUNT(DISTINCT source)::INTEGER AS n_sources FROM spelled GROUP BY common_name
)
SELECT source, name, n_rows, common_name, n_sources FROM spelled JOIN shared USING (common_name)
