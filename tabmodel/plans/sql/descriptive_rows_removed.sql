-- Survey rows other than the descriptive label rows.
SELECT * FROM area_survey WHERE GEO_ID IS DISTINCT FROM 'Geography'
