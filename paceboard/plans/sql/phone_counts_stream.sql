SELECT extension, call_date, max(outbound_count) AS outbounds, count(*) AS snapshots,
       max(snapshot_ts) AS last_snapshot_ts, count(DISTINCT agent_name) AS phone_names
FROM phone_snapshots GROUP BY extension, call_date
