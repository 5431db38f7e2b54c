WITH audits AS (
    SELECT TableName, try_strptime("Date", '%a %b %d %H:%M:%S UTC %Y') AS moment, bool_or(contains(Status, 'Over-Partitioned')) AS broken, max(PartitionsTotalSize) AS size
    FROM audit_history WHERE TableName IS NOT NULL AND Status IS NOT NULL AND try_strptime("Date", '%a %b %d %H:%M:%S UTC %Y') IS NOT NULL
    GROUP BY TableName, moment
), followed AS (
    SELECT *, lag(broken) OVER (PARTITION BY TableName ORDER BY moment) AS before FROM audits
)
SELECT TableName, count(*) AS AuditsNb, min(moment) AS FirstAudit, max(moment) AS LastAudit, arg_max(broken, moment) AS OverPartitioned,
    coalesce(max(moment) FILTER (broken <> before), min(moment)) AS StateSince,
    count(*) FILTER (broken AND NOT before) AS BrokenNb, count(*) FILTER (before AND NOT broken) AS RepairedNb,
    arg_max(size, moment) - arg_min(size, moment) AS SizeGrowth
FROM followed GROUP BY TableName
