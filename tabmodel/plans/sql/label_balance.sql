-- needs: modelling_table
-- Rows per label value and each class's share.
SELECT Obese, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share FROM modelling_table GROUP BY Obese
