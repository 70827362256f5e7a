"""The queries whose result plain SQL can state, restated in SQL (DuckDB dialect); the tests run these
statements to check the Spark jobs. The tables are views named ``audit_raw``, ``allowlist_log`` and ``ecs_topic``.

Each constant is a complete statement. The audit statements share one common table expression that
decodes a line with DuckDB's JSON functions by the same rules as the Spark decoder (strict JSON object,
typed read members, first reject reason).
"""

_DECODED_EVENTS = r"""
WITH raw AS (SELECT DISTINCT * FROM audit_raw),
parsed AS (
  SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM raw
),
checked AS (
  SELECT *,
    CASE WHEN j IS NOT NULL THEN json_type(j) END AS top_type,
    CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN (
      coalesce(json_type(j, '$.kind') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.level') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.auditID') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.stage') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.requestURI') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.verb') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.userAgent') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.cluster') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.requestReceivedTimestamp') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.stageTimestamp') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.user') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(j, '$.objectRef') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(j, '$.responseStatus') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(j, '$.user.username') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.user.uid') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.objectRef.resource') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.objectRef.namespace') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.objectRef.name') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.objectRef.subresource') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(j, '$.responseStatus.code') = 'NULL'
                   OR (json_type(j, '$.responseStatus.code') IN ('BIGINT', 'UBIGINT')
                       AND TRY_CAST(json_extract(j, '$.responseStatus.code') AS INTEGER) IS NOT NULL), true)
      AND coalesce(json_type(j, '$.user.groups') = 'NULL'
                   OR (json_type(j, '$.user.groups') = 'ARRAY'
                       AND coalesce(list_bool_and(list_transform(json_extract(j, '$.user.groups[*]'),
                                                  lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)), true)
      AND coalesce(json_type(j, '$.sourceIPs') = 'NULL'
                   OR (json_type(j, '$.sourceIPs') = 'ARRAY'
                       AND coalesce(list_bool_and(list_transform(json_extract(j, '$.sourceIPs[*]'),
                                                  lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)), true)
      AND coalesce(json_type(j, '$.annotations') = 'NULL'
                   OR (json_type(j, '$.annotations') = 'OBJECT'
                       AND coalesce(list_bool_and(list_transform(json_extract(j, '$.annotations.*'),
                                                  lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)), true)
    ) END AS types_ok
  FROM parsed
),
decoded AS (
  SELECT topic_partition, topic_offset, broker_ts, line,
    CASE WHEN line IS NULL THEN 'null'
         WHEN j IS NULL THEN 'malformed'
         WHEN top_type <> 'OBJECT' THEN 'not_object'
         WHEN NOT types_ok THEN 'bad_type'
         WHEN json_extract_string(j, '$.kind') IS DISTINCT FROM 'Event' THEN 'not_event'
    END AS reason,
    CASE WHEN top_type = 'OBJECT' AND types_ok THEN j END AS doc
  FROM checked
),
events AS (
  SELECT topic_partition, topic_offset, broker_ts, line,
    json_extract_string(doc, '$.auditID') AS audit_id,
    json_extract_string(doc, '$.stage') AS stage,
    json_extract_string(doc, '$.verb') AS verb,
    json_extract_string(doc, '$.objectRef.subresource') AS subresource,
    TRY_CAST(json_extract(doc, '$.responseStatus.code') AS INTEGER) AS status_code,
    json_extract_string(doc, '$.stageTimestamp') AS stage_timestamp,
    json_extract_string(doc, '$.requestReceivedTimestamp') AS event_start,
    json_extract_string(doc, '$.requestURI') AS request_uri,
    json_extract_string(doc, '$.objectRef.namespace') AS namespace,
    json_extract_string(doc, '$.objectRef.name') AS resource_name,
    json_extract_string(doc, '$.objectRef.resource') AS resource_type,
    json_extract_string(doc, '$.level') AS level,
    json_extract_string(doc, '$.userAgent') AS user_agent,
    json_extract_string(doc, '$.cluster') AS cluster,
    json_extract_string(doc, '$.user.username') AS username,
    json_extract_string(doc, '$.user.uid') AS uid,
    CASE WHEN json_type(doc, '$.user.groups') = 'ARRAY'
         THEN json_extract_string(doc, '$.user.groups[*]') ELSE [] END AS user_roles,
    CASE WHEN json_type(doc, '$.sourceIPs') = 'ARRAY'
         THEN json_extract_string(doc, '$.sourceIPs[*]')[1] END AS source_ip,
    CASE WHEN json_type(doc, '$.annotations') = 'OBJECT'
         THEN json_extract_string(json_extract(doc, '$.annotations'), '/authorization.k8s.io~1decision') END
         AS authz_decision
  FROM decoded WHERE reason IS NULL
),
rows AS (
  SELECT *, coalesce(audit_id, 'None') || ':' || coalesce(stage, 'None') AS row_id,
    list_transform(
      list_filter(
        list_transform(
          list_filter(string_split(regexp_extract(regexp_replace(coalesce(request_uri, ''), '[\t\r\n]', '', 'g'),
                                                  '^[^?#]*\?([^#]*)', 1), '&'), lambda p: p <> ''),
          lambda p: {'n': url_decode(replace(split_part(p, '=', 1), '+', ' ')),
                     'v': CASE WHEN position('=' IN p) > 0
                               THEN url_decode(replace(substr(p, position('=' IN p) + 1), '+', ' ')) ELSE '' END}),
        lambda kv: kv.n = 'command'),
      lambda kv: kv.v) AS exec_command,
    regexp_replace(stage_timestamp, '^(.*?\.[0-9]{3})[0-9]+', '\1') AS at_timestamp,
    CASE WHEN regexp_full_match(stage_timestamp,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN timezone('UTC', TRY_CAST(regexp_replace(stage_timestamp, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))
    END AS event_time,
    CASE WHEN regexp_full_match(event_start,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN timezone('UTC', TRY_CAST(regexp_replace(event_start, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))
    END AS start_time
  FROM events
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id
                                 ORDER BY broker_ts DESC, topic_partition DESC, topic_offset DESC) AS rn
    FROM rows) WHERE rn = 1
),
valid AS (
  SELECT * FROM allowlist_log WHERE grant_body IS NULL OR json_valid(grant_body)
),
live AS (
  SELECT grant_key, log_offset, grant_body, created_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY grant_key ORDER BY log_offset DESC) AS rn FROM valid
  ) WHERE rn = 1 AND grant_body IS NOT NULL
)
"""

#: Every raw record that does not become an audit event, with the first reason it fails.
DECODE_REJECTS_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, broker_ts, line, reason FROM decoded WHERE reason IS NOT NULL
"""

#: Outcome of each audit event's response code.
EVENT_OUTCOME_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, status_code,
  CASE WHEN status_code IS NULL THEN 'unknown' WHEN status_code < 400 THEN 'success' ELSE 'failure' END
    AS event_outcome
FROM rows
"""

#: Action of each audit event: its subresource when not empty, else its verb.
EVENT_ACTION_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, subresource, verb, coalesce(nullif(subresource, ''), verb) AS event_action
FROM rows
"""

#: Natural key of each audit row.
ROW_ID_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, audit_id AS event_id, stage, row_id FROM rows
"""

#: First source address of each audit event.
SOURCE_IP_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, source_ip FROM rows
"""

#: Authorisation decision annotation of each audit event.
AUTHZ_DECISION_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, authz_decision FROM rows
"""

#: Stage timestamp cut to milliseconds.
TIMESTAMP_MILLIS_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, stage_timestamp AS stage_timestamp_raw, at_timestamp FROM rows
"""

#: Ingest time of each audit event: the broker time of the record that carried it.
EVENT_INGESTED_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, row_id, broker_ts AS event_ingested FROM rows
"""

#: Row ids delivered more than once, with how they were delivered.
REDELIVERY_REPORT_SQL = _DECODED_EVENTS + """
SELECT row_id, count(*) AS deliveries, count(DISTINCT line) AS distinct_lines,
  count(DISTINCT topic_partition) AS partitions, min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM rows GROUP BY row_id HAVING count(*) >= 2
"""

#: Records at each hop of the flow.
HOP_RECORD_COUNTS_SQL = _DECODED_EVENTS + """,
topic AS (
  SELECT DISTINCT topic_partition, topic_offset, doc FROM ecs_topic
),
topic_rows AS (
  SELECT CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT'
                   AND json_type(doc, '$.k8s.audit.row_id') = 'VARCHAR'
                   AND json_extract_string(doc, '$.k8s.audit.row_id') <> ''
              THEN json_extract_string(doc, '$.k8s.audit.row_id') END AS row_id
  FROM topic
)
SELECT 'raw' AS hop, (SELECT count(*) FROM decoded) AS records
UNION ALL SELECT 'normalized', (SELECT count(*) FROM decoded WHERE reason IS NULL)
UNION ALL SELECT 'rejected', (SELECT count(*) FROM decoded WHERE reason IS NOT NULL)
UNION ALL SELECT 'deduplicated', (SELECT count(DISTINCT row_id) FROM rows)
UNION ALL SELECT 'ecs_topic', (SELECT count(*) FROM topic)
UNION ALL SELECT 'indexed', (SELECT count(DISTINCT row_id) FROM topic_rows)
"""

_VALID_LOG = """
WITH valid AS (
  SELECT * FROM allowlist_log WHERE grant_body IS NULL OR json_valid(grant_body)
)
"""

#: Live grants: last valid record per key, tombstones removed.
ALLOWLIST_STATE_SQL = _VALID_LOG + """
SELECT grant_key, log_offset, grant_body, created_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY grant_key ORDER BY log_offset DESC) AS rn FROM valid
) WHERE rn = 1 AND grant_body IS NOT NULL
"""

#: Live grants as of the last record created before 2026-03-05T12:00:00Z.
ALLOWLIST_STATE_AS_OF_SQL = _VALID_LOG + """
SELECT grant_key, log_offset, grant_body, created_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY grant_key ORDER BY log_offset DESC) AS rn FROM valid
  WHERE log_offset <= (SELECT max(log_offset) FROM allowlist_log
                       WHERE created_ts < TIMESTAMPTZ '2026-03-05 12:00:00+00')
) WHERE rn = 1 AND grant_body IS NOT NULL
"""

#: Each key's final record, whatever its body.
ALLOWLIST_COMPACTION_SQL = """
SELECT grant_key, log_offset, grant_body, created_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY grant_key ORDER BY log_offset DESC) AS rn FROM allowlist_log
) WHERE rn = 1
"""

#: Every period during which a key was live.
ALLOWLIST_KEY_HISTORY_SQL = _VALID_LOG + """,
runs AS (
  SELECT *, coalesce(sum(CASE WHEN grant_body IS NULL THEN 1 ELSE 0 END) OVER (
    PARTITION BY grant_key ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM valid
)
SELECT grant_key,
  min(log_offset) FILTER (WHERE grant_body IS NOT NULL) AS granted_offset,
  arg_min(created_ts, log_offset) FILTER (WHERE grant_body IS NOT NULL) AS granted_ts,
  max(log_offset) FILTER (WHERE grant_body IS NULL) AS revoked_offset,
  arg_max(created_ts, log_offset) FILTER (WHERE grant_body IS NULL) AS revoked_ts,
  count(grant_body) AS grants
FROM runs GROUP BY grant_key, run HAVING count(grant_body) > 0
"""

#: Start or end marker of each audit event.
EVENT_TYPE_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, stage,
  [CASE WHEN stage = 'ResponseStarted' THEN 'start' ELSE 'end' END] AS event_type
FROM rows
"""

#: User name, id and roles of each audit event.
USER_IDENTITY_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, username AS user_name, uid AS user_id, user_roles FROM rows
"""

#: Record time of each audit event.
EVENT_TIME_ASSIGN_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, stage_timestamp, event_time,
  epoch_us(event_time) / 1000000.0 AS epoch_seconds
FROM rows
"""

#: Exec approval of each audit event against the live grants.
EXEC_APPROVAL_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, row_id, cluster AS cluster_name, user_roles, subresource,
  CASE WHEN subresource = 'exec' THEN
    cluster IS NOT NULL AND coalesce(list_has_any(list_transform(user_roles, lambda r: cluster || ':' || r),
                                                  (SELECT coalesce(list(grant_key), []) FROM live)), false)
  END AS approved_exec
FROM rows
"""

#: Live grants that no deduplicated exec row used.
UNUSED_GRANTS_SQL = _DECODED_EVENTS + """,
used AS (
  SELECT DISTINCT cluster || ':' || role AS grant_key
  FROM (SELECT cluster, unnest(user_roles) AS role FROM latest WHERE subresource = 'exec' AND cluster IS NOT NULL)
)
SELECT grant_key, log_offset, grant_body, created_ts FROM live WHERE grant_key NOT IN (SELECT grant_key FROM used)
"""

#: The stages of each request side by side, and the request's duration.
REQUEST_STAGE_PAIRS_SQL = _DECODED_EVENTS + """
SELECT audit_id AS event_id, list_sort(list_distinct(list(stage))) AS stages, count(*) AS rows,
  min(start_time) AS received_time,
  max(CASE WHEN stage = 'ResponseComplete' THEN event_time END) AS complete_time,
  epoch_us(max(CASE WHEN stage = 'ResponseComplete' THEN event_time END)) - epoch_us(min(start_time)) AS duration_us
FROM latest WHERE audit_id IS NOT NULL GROUP BY audit_id
"""

#: Rows of one request whose millisecond timestamps collide.
MILLISECOND_COLLISIONS_SQL = _DECODED_EVENTS + """
SELECT audit_id AS event_id, at_timestamp, list_sort(list_distinct(list(row_id))) AS row_ids,
  list_sort(list_distinct(list(stage_timestamp))) AS raw_timestamps
FROM latest WHERE audit_id IS NOT NULL AND at_timestamp IS NOT NULL
GROUP BY audit_id, at_timestamp HAVING count(DISTINCT row_id) >= 2
"""

#: Raw records kept by the seven-day retention before the latest broker time (inclusive).
RAW_RETENTION_PURGE_SQL = """
SELECT topic_partition, topic_offset, broker_ts, line FROM audit_raw
WHERE broker_ts >= (SELECT max(broker_ts) FROM audit_raw) - INTERVAL 168 HOURS
"""

#: The landed raw table: one row per topic position, with the broker's UTC date.
RAW_LANDING_SQL = """
SELECT DISTINCT topic_partition, topic_offset, broker_ts, line,
  CAST(timezone('UTC', broker_ts) AS DATE) AS landing_date
FROM audit_raw
"""

#: Records per hop and broker hour, raw and document topics.
HOP_COUNTS_HOURLY_SQL = _DECODED_EVENTS + """,
hourly AS (
  SELECT date_trunc('hour', timezone('UTC', broker_ts)) AS hour_start, reason FROM decoded
)
SELECT 'raw' AS hop, hour_start, count(*) AS records FROM hourly GROUP BY hour_start
UNION ALL SELECT 'normalized', hour_start, count(*) FROM hourly WHERE reason IS NULL GROUP BY hour_start
UNION ALL SELECT 'rejected', hour_start, count(*) FROM hourly WHERE reason IS NOT NULL GROUP BY hour_start
UNION ALL SELECT 'ecs_topic', date_trunc('hour', timezone('UTC', broker_ts)), count(*)
  FROM (SELECT DISTINCT topic_partition, topic_offset, broker_ts FROM ecs_topic) GROUP BY 2
"""

_AS_OF = _DECODED_EVENTS + """,
execs AS (
  SELECT row_id, event_time, cluster, username, user_roles FROM latest WHERE subresource = 'exec'
),
probes AS (
  SELECT row_id, event_time, cluster || ':' || role AS grant_key
  FROM (SELECT row_id, event_time, cluster, unnest(user_roles) AS role FROM execs
        WHERE event_time IS NOT NULL AND cluster IS NOT NULL)
  WHERE role IS NOT NULL
),
records AS (
  SELECT grant_key, timezone('UTC', created_ts) AS t, log_offset, grant_body FROM valid
),
matched AS (
  SELECT p.row_id, bool_or(r.log_offset IS NOT NULL AND r.grant_body IS NOT NULL) AS live
  FROM probes p ASOF LEFT JOIN records r ON p.grant_key = r.grant_key AND r.t <= p.event_time
  GROUP BY p.row_id
),
then_now AS (
  SELECT e.row_id, e.event_time, e.cluster AS cluster_name, e.username AS user_name,
    coalesce(m.live, false) AS approved_then,
    e.cluster IS NOT NULL AND coalesce(list_has_any(list_transform(e.user_roles, lambda r: e.cluster || ':' || r),
                                                    (SELECT coalesce(list(grant_key), []) FROM live)), false)
      AS approved_now
  FROM execs e LEFT JOIN matched m ON m.row_id = e.row_id
)
"""

#: Approval of each deduplicated exec row against the allowlist as it stood at the row's event time.
EXEC_APPROVAL_AS_OF_SQL = _AS_OF + """
SELECT row_id, event_time, cluster_name, user_name, approved_then AS approved_exec FROM then_now
"""

#: Exec rows whose approval then differs from their approval now.
APPROVAL_DRIFT_SQL = _AS_OF + """
SELECT row_id, cluster_name, user_name, approved_then, approved_now FROM then_now
WHERE approved_then <> approved_now
"""

#: Each topic document checked against the declared document layout.
ECS_TOPIC_VALIDATE_SQL = """
WITH topic AS (SELECT DISTINCT topic_partition, topic_offset, doc FROM ecs_topic),
checked AS (
  SELECT topic_partition, topic_offset,
    CASE WHEN NOT json_valid(doc) THEN 'not_json'
         WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
         WHEN NOT (
      coalesce(json_type(doc, '$.event') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$.user') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$.source') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$.k8s') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$.k8s.audit') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$.orchestrator') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$.orchestrator.cluster') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$.orchestrator.resource') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$.http') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$.http.request') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$.http.response') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$.user_agent') IN ('OBJECT', 'NULL'), true)
      AND coalesce(json_type(doc, '$."@timestamp"') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.event.id') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.event.start') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.event.end') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.event.type') = 'NULL' OR (json_type(doc, '$.event.type') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.event.type[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)), true)
      AND coalesce(json_type(doc, '$.event.kind') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.event.action') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.event.outcome') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.event.dataset') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.user.name') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.user.id') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.user.roles') = 'NULL' OR (json_type(doc, '$.user.roles') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.user.roles[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)), true)
      AND coalesce(json_type(doc, '$.source.ip') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.k8s.audit.stage') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.k8s.audit.level') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.k8s.audit.verb') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.k8s.audit.subresource') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.k8s.audit.request_uri') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.k8s.audit.stage_timestamp_raw') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.k8s.audit.row_id') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.k8s.audit.exec_command') = 'NULL' OR (json_type(doc, '$.k8s.audit.exec_command') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.k8s.audit.exec_command[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)), true)
      AND coalesce(json_type(doc, '$.k8s.audit.authz_decision') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.orchestrator.type') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.orchestrator.cluster.name') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.orchestrator.namespace') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.orchestrator.resource.type') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.orchestrator.resource.name') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.http.request.method') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.http.response.status_code') = 'NULL' OR (json_type(doc, '$.http.response.status_code') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.http.response.status_code') AS INTEGER) IS NOT NULL), true)
      AND coalesce(json_type(doc, '$.user_agent.original') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(doc, '$.k8s.audit.approved_exec') IN ('BOOLEAN', 'NULL'), true)
         ) THEN 'wrong_type'
         WHEN coalesce(json_extract_string(doc, '$.k8s.audit.row_id'), '') = '' THEN 'no_row_id'
    END AS problem
  FROM topic
)
SELECT topic_partition, topic_offset, problem IS NULL AS valid, problem FROM checked
"""

#: Per live grant, the deduplicated exec activity it approves today.
GRANT_USAGE_SQL = _DECODED_EVENTS + """,
probes AS (
  SELECT DISTINCT row_id, audit_id, username, event_time, cluster || ':' || role AS grant_key
  FROM (SELECT row_id, audit_id, username, event_time, cluster, unnest(user_roles) AS role FROM latest
        WHERE subresource = 'exec' AND cluster IS NOT NULL)
  WHERE role IS NOT NULL
),
usage AS (
  SELECT grant_key, count(*) AS exec_rows, count(DISTINCT audit_id) AS requests, count(DISTINCT username) AS users,
    min(event_time) AS first_seen, max(event_time) AS last_seen
  FROM probes GROUP BY grant_key
)
SELECT l.grant_key, l.log_offset, coalesce(u.exec_rows, 0) AS exec_rows, coalesce(u.requests, 0) AS requests,
  coalesce(u.users, 0) AS users, u.first_seen, u.last_seen
FROM live l LEFT JOIN usage u ON u.grant_key = l.grant_key
"""

#: The decoded command arguments of each audit event.
EXEC_COMMAND_SQL = _DECODED_EVENTS + """
SELECT topic_partition, topic_offset, request_uri, exec_command FROM rows
"""

#: Refused or failed exec attempts among deduplicated rows.
DENIED_EXEC_ATTEMPTS_SQL = _DECODED_EVENTS + """
SELECT row_id, at_timestamp, cluster AS cluster_name, namespace, resource_name, username AS user_name, status_code,
  authz_decision, exec_command
FROM latest WHERE subresource = 'exec' AND status_code >= 400
"""

#: How often each exec command line occurs, by how many requests, users and clusters.
EXEC_COMMAND_COUNTS_SQL = _DECODED_EVENTS + """
SELECT exec_command, count(*) AS exec_rows, count(DISTINCT audit_id) AS requests, count(DISTINCT username) AS users,
  count(DISTINCT cluster) AS clusters
FROM latest WHERE subresource = 'exec' GROUP BY exec_command
"""

#: Deduplicated exec rows without approval.
UNAPPROVED_EXEC_HUNT_SQL = _DECODED_EVENTS + """
SELECT row_id, audit_id AS event_id, at_timestamp, stage_timestamp AS stage_timestamp_raw, stage,
  cluster AS cluster_name, namespace, resource_name, username AS user_name, user_roles, exec_command,
  CASE WHEN status_code IS NULL THEN 'unknown' WHEN status_code < 400 THEN 'success' ELSE 'failure' END
    AS event_outcome,
  status_code
FROM latest
WHERE subresource = 'exec'
  AND NOT (cluster IS NOT NULL AND coalesce(list_has_any(list_transform(user_roles, lambda r: cluster || ':' || r),
                                                         (SELECT coalesce(list(grant_key), []) FROM live)), false))
"""

_ECS_SELECT = """
  at_timestamp, audit_id AS event_id, event_start, stage_timestamp AS event_end,
  [CASE WHEN stage = 'ResponseStarted' THEN 'start' ELSE 'end' END] AS event_type, 'event' AS event_kind,
  coalesce(nullif(subresource, ''), verb) AS event_action,
  CASE WHEN status_code IS NULL THEN 'unknown' WHEN status_code < 400 THEN 'success' ELSE 'failure' END
    AS event_outcome,
  'k8s.audit' AS event_dataset, username AS user_name, uid AS user_id, user_roles, source_ip, stage, level, verb,
  subresource, request_uri, stage_timestamp AS stage_timestamp_raw, row_id, exec_command, authz_decision,
  'kubernetes' AS orchestrator_type, cluster AS cluster_name, namespace, resource_type, resource_name,
  verb AS http_method, status_code, user_agent
"""

_APPROVED = """
  CASE WHEN subresource = 'exec' THEN
    cluster IS NOT NULL AND coalesce(list_has_any(list_transform(user_roles, lambda r: cluster || ':' || r),
                                                  (SELECT coalesce(list(grant_key), []) FROM live)), false)
  END"""

#: The thirty-leaf ECS row of each audit event.
ECS_NORMALIZE_SQL = _DECODED_EVENTS + "SELECT topic_partition, topic_offset," + _ECS_SELECT + "FROM rows"

#: One ECS row per row_id, the latest delivery.
DEDUPE_ROW_ID_SQL = _DECODED_EVENTS + "SELECT topic_partition, topic_offset, broker_ts," + _ECS_SELECT + "FROM latest"

#: The deduplicated, approval-stamped document table.
EXEC_APPROVAL_BATCH_SQL = (_DECODED_EVENTS + "SELECT topic_partition, topic_offset," + _ECS_SELECT + ","
                           + _APPROVED + " AS approved_exec FROM latest")

#: Unapproved exec activity per cluster, user and command line.
UNAPPROVED_EXEC_SUMMARY_SQL = _DECODED_EVENTS + """,
stamped AS (SELECT *, """ + _APPROVED + """ AS approved FROM latest)
SELECT cluster AS cluster_name, username AS user_name, exec_command, count(*) AS rows,
  count(DISTINCT audit_id) AS requests, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM stamped WHERE approved = false GROUP BY cluster, username, exec_command
"""

#: When and where each exec command line first appeared.
EXEC_COMMAND_FIRST_SEEN_SQL = _DECODED_EVENTS + """
SELECT exec_command, first_seen, f.u AS first_user, f.c AS first_cluster, f.n AS first_namespace, f.p AS first_pod,
  last_seen, exec_rows, users
FROM (
  SELECT exec_command, min(event_time) AS first_seen,
    arg_min({'u': username, 'c': cluster, 'n': namespace, 'p': resource_name}, (event_time, row_id)) AS f,
    max(event_time) AS last_seen, count(*) AS exec_rows, count(DISTINCT username) AS users
  FROM latest WHERE subresource = 'exec' AND event_time IS NOT NULL GROUP BY exec_command
)
"""

_RECORD_SELECT = """
SELECT topic_partition, topic_offset, broker_ts,
  json_extract_string(doc, '$.kind') AS kind, json_extract_string(doc, '$.level') AS level,
  json_extract_string(doc, '$.auditID') AS audit_id, json_extract_string(doc, '$.stage') AS stage,
  json_extract_string(doc, '$.requestURI') AS request_uri, json_extract_string(doc, '$.verb') AS verb,
  json_extract_string(doc, '$.user.username') AS username, json_extract_string(doc, '$.user.uid') AS uid,
  CASE WHEN json_type(doc, '$.user.groups') = 'ARRAY' THEN json_extract_string(doc, '$.user.groups[*]') END AS groups,
  CASE WHEN json_type(doc, '$.sourceIPs') = 'ARRAY' THEN json_extract_string(doc, '$.sourceIPs[*]') END AS source_ips,
  json_extract_string(doc, '$.userAgent') AS user_agent,
  json_extract_string(doc, '$.objectRef.resource') AS resource,
  json_extract_string(doc, '$.objectRef.namespace') AS namespace,
  json_extract_string(doc, '$.objectRef.name') AS name,
  json_extract_string(doc, '$.objectRef.subresource') AS subresource,
  TRY_CAST(json_extract(doc, '$.responseStatus.code') AS INTEGER) AS status_code,
  json_extract_string(doc, '$.requestReceivedTimestamp') AS request_received_timestamp,
  json_extract_string(doc, '$.stageTimestamp') AS stage_timestamp,
  CASE WHEN json_type(doc, '$.annotations') = 'OBJECT'
       THEN CAST(json_extract(doc, '$.annotations') AS MAP(VARCHAR, VARCHAR)) END AS annotations,
  json_extract_string(doc, '$.cluster') AS cluster
FROM decoded
"""

#: Typed audit records of every raw record that decodes, whatever its kind.
JSON_DECODE_SQL = _DECODED_EVENTS + _RECORD_SELECT + "WHERE reason IS NULL OR reason = 'not_event'"

#: Decoded records whose kind is exactly Event.
AUDIT_EVENT_FILTER_SQL = _DECODED_EVENTS + _RECORD_SELECT + "WHERE reason IS NULL"

#: One alert per unapproved exec row_id, with the values of its earliest unapproved delivery.
UNAPPROVED_EXEC_ALERTS_SQL = _DECODED_EVENTS + """,
stamped AS (SELECT *, """ + _APPROVED + """ AS approved FROM rows)
SELECT row_id, audit_id AS event_id, at_timestamp, cluster AS cluster_name, namespace, resource_name,
  username AS user_name, exec_command
FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id
                               ORDER BY broker_ts, topic_partition, topic_offset) AS first_rn
  FROM stamped WHERE approved = false
) WHERE first_rn = 1
"""

#: One row per exec request: where, who, which command, start, end, outcome, approval then and now.
EXEC_SESSIONS_SQL = _AS_OF + """,
per_row AS (
  SELECT l.row_id, l.audit_id, l.stage, l.event_time, l.cluster, l.namespace, l.resource_name, l.username,
    l.exec_command, l.status_code, t.approved_then, t.approved_now
  FROM latest l JOIN then_now t ON t.row_id = l.row_id
  WHERE l.subresource = 'exec' AND l.audit_id IS NOT NULL
),
grouped AS (
  SELECT audit_id AS event_id,
    arg_max({'c': cluster, 'n': namespace, 'p': resource_name, 'u': username, 'x': exec_command,
             's': status_code},
            (stage = 'ResponseComplete', event_time IS NOT NULL, coalesce(event_time, TIMESTAMP '1970-01-01'),
             row_id)) AS f,
    min(CASE WHEN stage = 'ResponseStarted' THEN event_time END) AS started_at,
    max(CASE WHEN stage = 'ResponseComplete' THEN event_time END) AS ended_at,
    arg_min(approved_then, (event_time IS NULL, coalesce(event_time, TIMESTAMP '1970-01-01'), row_id))
      AS approved_then,
    bool_or(approved_now) AS approved_now
  FROM per_row GROUP BY audit_id
)
SELECT event_id, f.c AS cluster_name, f.n AS namespace, f.p AS resource_name, f.u AS user_name,
  f.x AS exec_command, started_at, ended_at, epoch_us(ended_at) - epoch_us(started_at) AS duration_us,
  CASE WHEN f.s IS NULL THEN 'unknown' WHEN f.s < 400 THEN 'success' ELSE 'failure' END AS final_outcome,
  f.s AS status_code, approved_then, approved_now
FROM grouped
"""

#: Kinds of request by their bytes in the log, with the running share of the larger ones.
AUDIT_NOISE_REPORT_SQL = _DECODED_EVENTS + """,
kinds AS (
  SELECT username AS user_name, verb, resource_type, subresource, level, count(*) AS records,
    sum(strlen(line))::BIGINT AS bytes
  FROM rows GROUP BY ALL
)
SELECT *, bytes / (sum(bytes) OVER ())::BIGINT AS share,
  (sum(bytes) OVER (ORDER BY bytes DESC))::BIGINT / (sum(bytes) OVER ())::BIGINT AS covered_share
FROM kinds
"""

#: Neighbouring event times of a cluster that lie more than 15 minutes apart.
AUDIT_SILENCE_GAPS_SQL = _DECODED_EVENTS + """,
seen AS (
  SELECT cluster AS cluster_name, event_time AS gap_start,
    lead(event_time) OVER (PARTITION BY cluster ORDER BY event_time) AS gap_end
  FROM rows WHERE cluster IS NOT NULL AND event_time IS NOT NULL
)
SELECT *, epoch_us(coalesce(gap_end, (SELECT max(gap_start) FROM seen))) - epoch_us(gap_start) AS gap_us
FROM seen WHERE gap_us > 900000000
"""

#: Refused exec rows with the first success of the same user on the same cluster within a day.
EXEC_DENIED_THEN_ALLOWED_SQL = _DECODED_EVENTS + """,
execs AS (SELECT row_id, username AS user_name, cluster AS cluster_name, event_time, status_code
          FROM latest WHERE subresource = 'exec')
SELECT d.row_id, d.user_name, d.cluster_name, d.event_time AS denied_time, a.row_id AS allowed_row_id,
  a.event_time AS allowed_time
FROM execs d JOIN execs a ON a.user_name = d.user_name AND a.cluster_name = d.cluster_name
  AND a.event_time > d.event_time AND a.event_time <= d.event_time + INTERVAL 24 HOUR
WHERE d.status_code = 403 AND a.status_code < 400
QUALIFY row_number() OVER (PARTITION BY d.row_id ORDER BY a.event_time, a.row_id) = 1
"""

#: For each exec that succeeded without approval the group with the fewest members, counted per grant.
GRANT_PROPOSALS_SQL = _DECODED_EVENTS + """,
hunt AS (""" + UNAPPROVED_EXEC_HUNT_SQL[len(_DECODED_EVENTS):] + """),
wanted AS (SELECT * FROM hunt WHERE event_outcome = 'success' AND cluster_name IS NOT NULL),
members AS (
  SELECT cluster || ':' || role AS grant_key, count(DISTINCT username) AS members
  FROM (SELECT cluster, username, unnest(user_roles) AS role FROM rows)
  WHERE role <> 'system:authenticated' GROUP BY 1
),
proposed AS (
  SELECT row_id, arg_min(m, (members, grant_key)) AS m
  FROM (SELECT row_id, cluster_name || ':' || unnest(user_roles) AS grant_key FROM wanted) JOIN members m USING (grant_key)
  GROUP BY row_id
)
SELECT m.grant_key AS grant_key, count(*) AS exec_rows, count(DISTINCT user_name) AS users, m.members AS members
FROM wanted LEFT JOIN proposed USING (row_id) GROUP BY ALL
"""

#: The permissions that each user used, with resources of the same verbs together.
LEAST_PRIVILEGE_ROLES_SQL = _DECODED_EVENTS + """,
used AS (
  SELECT username AS user_name, cluster AS cluster_name, namespace,
    CASE WHEN json_type(line, '$.objectRef.apiGroup') = 'VARCHAR' THEN json_extract_string(line, '$.objectRef.apiGroup')
         ELSE '' END AS api_group,
    CASE WHEN subresource <> '' THEN resource_type || '/' || subresource ELSE resource_type END AS resource,
    list_sort(list(DISTINCT verb)) AS verbs, max(event_time) AS last_used
  FROM rows
  WHERE username IS NOT NULL AND verb IS NOT NULL AND resource_type IS NOT NULL AND status_code <> 403
  GROUP BY ALL
)
SELECT user_name, cluster_name, namespace, api_group, verbs, list_sort(list(resource)) AS resources, max(last_used) AS last_used
FROM used GROUP BY ALL
"""

#: Rows of each object numbered by lifetime, and what each lifetime holds.
OBJECT_LIFETIMES_SQL = _DECODED_EVENTS + """,
writes AS (
  SELECT *, lag(verb) OVER (PARTITION BY cluster, namespace, resource_type, resource_name ORDER BY event_time, row_id) AS before
  FROM latest
  WHERE stage = 'ResponseComplete' AND status_code < 400 AND verb IN ('create', 'update', 'patch', 'delete')
    AND coalesce(subresource, '') = '' AND audit_id IS NOT NULL AND cluster IS NOT NULL AND resource_type IS NOT NULL
    AND resource_name IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE verb = 'create' OR before IS NULL OR before = 'delete')
    OVER (PARTITION BY cluster, namespace, resource_type, resource_name ORDER BY event_time, row_id) AS life
  FROM writes
)
SELECT arg_min(row_id, (event_time, row_id)) AS first_row_id, cluster AS cluster_name, namespace, resource_type, resource_name,
  max(event_time) FILTER (WHERE verb = 'create') AS created_time,
  max(username) FILTER (WHERE verb = 'create') AS created_by,
  count(*) FILTER (WHERE verb IN ('update', 'patch')) AS changes,
  max(event_time) FILTER (WHERE verb IN ('update', 'patch')) AS changed_time,
  arg_max({'u': username}, (event_time, row_id)) FILTER (WHERE verb IN ('update', 'patch')).u AS changed_by,
  max(event_time) FILTER (WHERE verb = 'delete') AS deleted_time,
  max(username) FILTER (WHERE verb = 'delete') AS deleted_by
FROM numbered GROUP BY life, cluster, namespace, resource_type, resource_name
"""

#: Each user's day against all earlier days, kind by kind.
USER_ACTIVITY_SHIFT_SQL = _DECODED_EVENTS + """,
requests AS (
  SELECT username AS user_name, event_time::DATE AS day,
    {'c': cluster, 'n': namespace, 'r': resource_type, 'a': coalesce(nullif(subresource, ''), verb)}::VARCHAR AS kind
  FROM latest WHERE audit_id IS NOT NULL AND username IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY event_time, row_id) = 1
),
days AS (SELECT user_name, day, count(*) AS requests FROM requests GROUP BY ALL),
compared AS (
  SELECT d.user_name, d.day, d.requests, r.kind, count(*) FILTER (WHERE r.day = d.day) AS n,
    count(*) FILTER (WHERE r.day < d.day) AS earlier_n
  FROM days d JOIN requests r ON r.user_name = d.user_name AND r.day <= d.day GROUP BY ALL
),
totals AS (SELECT *, sum(earlier_n) OVER (PARTITION BY user_name, day) AS earlier_requests FROM compared)
SELECT user_name, day, requests, earlier_requests::BIGINT AS earlier_requests, count(*) FILTER (WHERE earlier_n = 0) AS new_kinds,
  CASE WHEN earlier_requests > 0 THEN round(sum(abs(n / requests - earlier_n / earlier_requests)) / 2, 9) END AS shift
FROM totals GROUP BY user_name, day, requests, earlier_requests
"""

#: Query name -> its SQL statement, for every query stated here.
QUERY_SQL = {
    "decode_rejects": DECODE_REJECTS_SQL,
    "event_outcome": EVENT_OUTCOME_SQL,
    "event_action": EVENT_ACTION_SQL,
    "row_id": ROW_ID_SQL,
    "source_ip": SOURCE_IP_SQL,
    "authz_decision": AUTHZ_DECISION_SQL,
    "timestamp_millis": TIMESTAMP_MILLIS_SQL,
    "event_ingested": EVENT_INGESTED_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "hop_record_counts": HOP_RECORD_COUNTS_SQL,
    "allowlist_state": ALLOWLIST_STATE_SQL,
    "allowlist_state_stream": ALLOWLIST_STATE_SQL,
    "raw_retention_purge": RAW_RETENTION_PURGE_SQL,
    "raw_landing": RAW_LANDING_SQL,
    "hop_counts_hourly": HOP_COUNTS_HOURLY_SQL,
    "allowlist_state_as_of": ALLOWLIST_STATE_AS_OF_SQL,
    "allowlist_compaction": ALLOWLIST_COMPACTION_SQL,
    "allowlist_key_history": ALLOWLIST_KEY_HISTORY_SQL,
    "event_type": EVENT_TYPE_SQL,
    "user_identity": USER_IDENTITY_SQL,
    "event_time_assign": EVENT_TIME_ASSIGN_SQL,
    "exec_approval": EXEC_APPROVAL_SQL,
    "unused_grants": UNUSED_GRANTS_SQL,
    "request_stage_pairs": REQUEST_STAGE_PAIRS_SQL,
    "millisecond_collisions": MILLISECOND_COLLISIONS_SQL,
    "exec_approval_as_of": EXEC_APPROVAL_AS_OF_SQL,
    "approval_drift": APPROVAL_DRIFT_SQL,
    "ecs_topic_validate": ECS_TOPIC_VALIDATE_SQL,
    "grant_usage": GRANT_USAGE_SQL,
    "exec_command": EXEC_COMMAND_SQL,
    "denied_exec_attempts": DENIED_EXEC_ATTEMPTS_SQL,
    "exec_command_counts": EXEC_COMMAND_COUNTS_SQL,
    "unapproved_exec_hunt": UNAPPROVED_EXEC_HUNT_SQL,
    "ecs_normalize": ECS_NORMALIZE_SQL,
    "dedupe_row_id": DEDUPE_ROW_ID_SQL,
    "ecs_table_build": DEDUPE_ROW_ID_SQL,
    "exec_approval_batch": EXEC_APPROVAL_BATCH_SQL,
    "unapproved_exec_summary": UNAPPROVED_EXEC_SUMMARY_SQL,
    "exec_command_first_seen": EXEC_COMMAND_FIRST_SEEN_SQL,
    "json_decode": JSON_DECODE_SQL,
    "unapproved_exec_alerts": UNAPPROVED_EXEC_ALERTS_SQL,
    "exec_sessions": EXEC_SESSIONS_SQL,
    "audit_event_filter": AUDIT_EVENT_FILTER_SQL,
    "audit_noise_report": AUDIT_NOISE_REPORT_SQL,
    "audit_silence_gaps": AUDIT_SILENCE_GAPS_SQL,
    "exec_denied_then_allowed": EXEC_DENIED_THEN_ALLOWED_SQL,
    "grant_proposals": GRANT_PROPOSALS_SQL,
    "least_privilege_roles": LEAST_PRIVILEGE_ROLES_SQL,
    "object_lifetimes": OBJECT_LIFETIMES_SQL,
    "user_activity_shift": USER_ACTIVITY_SHIFT_SQL,
}
