-- Audit history rows whose Status contains Over-Partitioned, and their share.
SELECT count(*) FILTER (WHERE contains(Status, 'Over-Partitioned'))::BIGINT AS OverPartitionedTablesNb,
  CAST(count(*) FILTER (WHERE contains(Status, 'Over-Partitioned')) AS DOUBLE) / NULLIF(count(*), 0) * 100.0 AS OVPercent
FROM audit_history
