-- Every audit history row with the history-wide totals appended.
SELECT h.*, t.OverPartitionedTablesNb, t.OVPercent, t.KeyProbNb
FROM audit_history AS h,
  (SELECT count(*) FILTER (WHERE contains(Status, 'Over-Partitioned'))::BIGINT AS OverPartitionedTablesNb,
     CAST(count(*) FILTER (WHERE contains(Status, 'Over-Partitioned')) AS DOUBLE) / NULLIF(count(*), 0) * 100.0 AS OVPercent,
     count(*) FILTER (WHERE length(KeyChoiceRecommendation) > 5)::BIGINT AS KeyProbNb
   FROM audit_history) AS t
