-- Audit history rows whose key advice is longer than 5 code points.
SELECT count(*) FILTER (WHERE length(KeyChoiceRecommendation) > 5)::BIGINT AS KeyProbNb FROM audit_history
