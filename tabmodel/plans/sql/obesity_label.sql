-- Health rows with the 0/1 label Obesity >= 30 (null or NaN gives 0).
SELECT OBJECTID, NAME, Obesity,
       (CASE WHEN NOT isnan(Obesity) AND Obesity >= 30 THEN 1 ELSE 0 END)::INTEGER AS Obese
FROM health_outcomes
