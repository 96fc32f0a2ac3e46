"""DuckDB statements that state what the jobs return.

Each statement reads the input tables as views named after them (and uses
the jobs' default parameters: caller ``all-analysts``, source catalog
``ops``, destination ``bu``). They are written independently of the Spark
code, as plain SQL over the raw tables, and serve as checks of the jobs.
Run them with the session time zone set to UTC.
"""

from __future__ import annotations

CALLER = "all-analysts"
TOLERATED = "Permission assignment APIs are not available for this workspace."

# Shared common table expressions, composed into the statements below.
_BASE = f"""
listing AS (SELECT DISTINCT * FROM workspaces),
tenants AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY run_id DESC) AS rn FROM listing)
  WHERE rn = 1),
labels AS (
  SELECT workspace_id,
         first(workspace_name ORDER BY creation_time DESC NULLS LAST, workspace_name DESC) AS workspace_name
  FROM tenants GROUP BY workspace_id),
responses AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, workspace_id) AS rn FROM assignment_export)
  WHERE rn = 1),
triage AS (
  SELECT l.run_id, l.workspace_id,
         CASE WHEN r.run_id IS NULL THEN 'missing'
              WHEN r.error = '{TOLERATED}' THEN 'skipped'
              WHEN r.error IS NOT NULL THEN 'failed'
              WHEN r.assignments IS NULL OR len(r.assignments) = 0 THEN 'empty'
              ELSE 'ok' END AS status,
         r.error,
         r.assignments
  FROM (SELECT DISTINCT run_id, workspace_id FROM workspaces) l
  LEFT JOIN responses r ON r.run_id = l.run_id AND r.workspace_id = l.workspace_id),
complete_runs AS (
  SELECT run_id FROM triage GROUP BY run_id
  HAVING sum(CASE WHEN status IN ('failed', 'missing') THEN 1 ELSE 0 END) = 0),
expanded AS (
  SELECT p.run_id, p.workspace_id, p.workspace_name, CAST(i AS INTEGER) AS position,
         r.assignments[i].principal AS principal, r.assignments[i].permissions AS permissions
  FROM (SELECT DISTINCT run_id, workspace_id, workspace_name FROM workspaces) p
  JOIN responses r ON r.run_id = p.run_id AND r.workspace_id = p.workspace_id
  CROSS JOIN LATERAL (SELECT unnest(generate_series(1, len(r.assignments))) AS i)
  WHERE r.error IS NULL AND r.assignments IS NOT NULL),
resolved AS (
  SELECT DISTINCT run_id, workspace_id, workspace_name,
         coalesce(principal.user_name, principal.service_principal_name, principal.group_name) AS identity_name,
         CASE WHEN principal.user_name IS NOT NULL THEN 'user'
              WHEN principal.service_principal_name IS NOT NULL THEN 'service_principal'
              WHEN principal.group_name IS NOT NULL THEN 'group' END AS identity_type,
         permissions, principal.display_name AS display_name
  FROM expanded),
synced AS (
  SELECT workspace_id, workspace_name, identity_name, identity_type, permissions, display_name
  FROM resolved WHERE run_id = (SELECT max(run_id) FROM complete_runs)),
grants AS (
  SELECT CAST(workspace_id AS VARCHAR) AS workspace_id, identity_name, 'synced' AS source FROM synced
  UNION ALL
  SELECT workspace_id, identity_name, 'manual' FROM manual_grants),
edges AS (
  SELECT DISTINCT member, group_name FROM group_members
  WHERE member IS NOT NULL AND group_name IS NOT NULL)
"""

# Breadth-first closure from the seeds(principal) relation, least depth kept.
_CLOSURE_FROM = """
closure(principal, identity_name, depth) USING KEY (principal, identity_name) AS (
  SELECT principal, principal, 0 FROM {seeds}
  UNION
  SELECT w.principal, e.group_name, w.depth + 1
  FROM closure w JOIN edges e ON e.member = w.identity_name
  LEFT JOIN recurring.closure r ON r.principal = w.principal AND r.identity_name = e.group_name
  WHERE r.principal IS NULL)
"""

_CALLER = f"""
caller_seed AS (SELECT '{CALLER}' AS principal),
""" + _CLOSURE_FROM.format(seeds="caller_seed") + """,
caller_grants AS (
  SELECT g.workspace_id, g.identity_name, g.source FROM grants g
  WHERE g.identity_name IN (SELECT identity_name FROM closure)),
entitled AS (
  SELECT e.workspace_id, l.workspace_name FROM (
    SELECT DISTINCT TRY_CAST(workspace_id AS BIGINT) AS workspace_id FROM caller_grants
    WHERE CAST(TRY_CAST(workspace_id AS BIGINT) AS VARCHAR) = workspace_id) e
  LEFT JOIN labels l ON l.workspace_id = e.workspace_id)
"""

_PRINCIPALS = """
principals AS (
  SELECT member AS principal FROM group_members WHERE member IS NOT NULL
  UNION SELECT group_name FROM group_members WHERE group_name IS NOT NULL
  UNION SELECT identity_name FROM grants WHERE identity_name IS NOT NULL),
""" + _CLOSURE_FROM.format(seeds="principals") + """,
grant_pairs AS (
  SELECT DISTINCT identity_name, TRY_CAST(workspace_id AS BIGINT) AS workspace_id FROM grants
  WHERE identity_name IS NOT NULL AND CAST(TRY_CAST(workspace_id AS BIGINT) AS VARCHAR) = workspace_id),
matrix AS (
  SELECT DISTINCT c.principal, p.workspace_id FROM closure c JOIN grant_pairs p ON p.identity_name = c.identity_name)
"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip().rstrip(",") for p in parts) + "\n"


_RESTRICTED = _with(_BASE, _CALLER)

TENANT_LABELS = _with(_BASE) + "SELECT workspace_id, workspace_name FROM labels"

ATTACH_LABEL = _with(_BASE) + "SELECT l.workspace_name, a.* FROM audit_log a LEFT JOIN labels l USING (workspace_id)"

FILTER_ENTITLED = _RESTRICTED + "SELECT a.* FROM audit_log a WHERE a.workspace_id IN (SELECT workspace_id FROM entitled)"

RESTRICTED_AUDIT_READ = _RESTRICTED + "SELECT e.workspace_name, a.* FROM audit_log a JOIN entitled e USING (workspace_id)"

RESTRICTED_USAGE_READ = _RESTRICTED + "SELECT e.workspace_name, u.* FROM usage_log u JOIN entitled e USING (workspace_id)"

PASSTHROUGH_PRICES = "SELECT * FROM sku_prices"

FLAGSHIP_USAGE_BY_TENANT = _RESTRICTED + """
SELECT e.workspace_name, u.sku_name, count(*) AS n_records, sum(u.usage_quantity) AS total_quantity
FROM usage_log u JOIN entitled e USING (workspace_id) GROUP BY ALL"""

CALLER_VISIBLE_TENANTS = _RESTRICTED + """
SELECT v.workspace_id, l.workspace_name, v.via FROM (
  SELECT TRY_CAST(workspace_id AS BIGINT) AS workspace_id, list_sort(list_distinct(list(identity_name))) AS via
  FROM caller_grants WHERE CAST(TRY_CAST(workspace_id AS BIGINT) AS VARCHAR) = workspace_id GROUP BY 1) v
LEFT JOIN labels l USING (workspace_id)"""

ENTITLEMENT_MATRIX = _with(_BASE, _PRINCIPALS) + """
SELECT m.principal, m.workspace_id, l.workspace_name FROM matrix m LEFT JOIN labels l USING (workspace_id)"""

_PRICED = """
priced AS (
  SELECT u.*, (SELECT p.currency_code FROM sku_prices p WHERE p.sku_name = u.sku_name
                 AND p.price_start_time <= u.usage_start_time
                 AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
               ORDER BY p.price_start_time DESC LIMIT 1) AS currency_code,
              (SELECT p.unit_price FROM sku_prices p WHERE p.sku_name = u.sku_name
                 AND p.price_start_time <= u.usage_start_time
                 AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
               ORDER BY p.price_start_time DESC LIMIT 1) AS unit_price
  FROM (SELECT e.workspace_name, u.* FROM usage_log u JOIN entitled e USING (workspace_id)) u)
"""

USAGE_COST_BY_TENANT_MONTH = _with(_BASE, _CALLER, _PRICED) + """
SELECT workspace_name, CAST(date_trunc('month', usage_date) AS DATE) AS usage_month, currency_code,
       count(*) AS n_records, sum(usage_quantity) AS total_quantity,
       CAST(sum(usage_quantity * unit_price) AS DOUBLE) AS total_cost
FROM priced GROUP BY ALL"""

COST_SPIKES = _with(_BASE, _CALLER, _PRICED, """
per_sku AS (
  SELECT workspace_id, currency_code, usage_date, sku_name,
         sum(CAST(usage_quantity AS DECIMAL(20,6)) * CAST(unit_price AS DECIMAL(15,6))) AS cost
  FROM priced WHERE unit_price IS NOT NULL GROUP BY ALL),
daily AS (
  SELECT workspace_id, currency_code, usage_date, sum(cost) AS cost, first(sku_name ORDER BY cost DESC, sku_name) AS top_sku
  FROM per_sku GROUP BY ALL),
compared AS (
  SELECT d.*, (SELECT max(p.cost) FROM daily p WHERE p.workspace_id = d.workspace_id AND p.currency_code = d.currency_code
                 AND p.usage_date BETWEEN d.usage_date - 28 AND d.usage_date - 1) AS previous_max
  FROM daily d)
""") + """
SELECT workspace_id, currency_code, usage_date, CAST(cost AS DOUBLE) AS cost, CAST(previous_max AS DOUBLE) AS previous_max, top_sku
FROM compared WHERE previous_max > 0 AND cost >= previous_max + previous_max"""

LOAD_AUDIT_STORE = """
SELECT load_date, count(*) AS n_rows, count(*) FILTER (delivery = 1) AS n_added,
       count(*) FILTER (delivery = 1 AND event_date < load_date) AS n_late,
       min(event_date) FILTER (delivery = 1) AS first_event_date,
       CAST(sum(count(*) FILTER (delivery = 1)) OVER (ORDER BY load_date) AS BIGINT) AS store_rows
FROM (SELECT CAST(ingested_at AS DATE) AS load_date, CAST(event_time AS DATE) AS event_date,
             row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS delivery FROM audit_log)
GROUP BY load_date"""

# The exact numbers, which the job estimates.
EXACT_ACTIVE_ACTORS = _with(_BASE, _PRINCIPALS) + """
SELECT m.principal AS group_name, CAST(date_trunc('month', a.event_time) AS DATE) AS month, a.service_name,
       count(DISTINCT a.event_id) AS n_events, count(DISTINCT a.actor.email) AS n_actors
FROM matrix m JOIN audit_log a USING (workspace_id)
WHERE m.principal IN (SELECT group_name FROM edges) GROUP BY ALL"""

UNPRICED_USAGE = """
SELECT sku_name, usage_date, count(*) AS n_records, sum(usage_quantity) AS total_quantity
FROM usage_log u WHERE NOT EXISTS (
  SELECT 1 FROM sku_prices p WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
    AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time))
GROUP BY ALL"""

AUDIT_ACTIVITY_BY_TENANT_DAY = _RESTRICTED + """
SELECT e.workspace_name, CAST(a.event_time AS DATE) AS event_date, a.service_name,
       count(DISTINCT a.event_id) AS n_events,
       count(DISTINCT CASE WHEN a.status_code >= 400 THEN a.event_id END) AS n_failed,
       count(DISTINCT a.actor.email) AS n_actors
FROM audit_log a JOIN entitled e USING (workspace_id) GROUP BY ALL"""

TOP_ACTORS_PER_TENANT = _RESTRICTED + """
SELECT workspace_id, CAST(rank AS INTEGER) AS rank, actor_email, n_events FROM (
  SELECT workspace_id, actor_email, n_events,
         row_number() OVER (PARTITION BY workspace_id ORDER BY n_events DESC, actor_email) AS rank
  FROM (SELECT a.workspace_id, a.actor.email AS actor_email, count(DISTINCT a.event_id) AS n_events
        FROM audit_log a JOIN entitled e USING (workspace_id)
        WHERE a.actor.email IS NOT NULL GROUP BY ALL))
WHERE rank <= 5"""

LATE_EVENTS_BY_TENANT = _RESTRICTED + """
SELECT a.workspace_id, count(DISTINCT a.event_id) AS n_events,
       count(DISTINCT CASE WHEN epoch_us(a.ingested_at) - epoch_us(a.event_time) > 3600000000
                           THEN a.event_id END) AS n_late,
       max((epoch_us(a.ingested_at) - epoch_us(a.event_time)) / 1e6) AS max_delay_seconds
FROM audit_log a JOIN entitled e USING (workspace_id) GROUP BY ALL"""

COMBINE_GRANTS = _with(_BASE) + "SELECT * FROM grants"

CALLER_IDENTITIES = _with(_BASE, _CALLER) + "SELECT identity_name, CAST(depth AS INTEGER) AS depth FROM closure"

CALLER_GRANTS = _with(_BASE, _CALLER) + "SELECT * FROM caller_grants"

_MEMBER_CLOSURE = """
member_names AS (
  SELECT member AS principal FROM group_members WHERE member IS NOT NULL
  UNION SELECT group_name FROM group_members WHERE group_name IS NOT NULL),
""" + _CLOSURE_FROM.format(seeds="member_names")

RESOLVE_MEMBERSHIP = _with(_BASE, _MEMBER_CLOSURE) + \
    "SELECT principal, identity_name, CAST(depth AS INTEGER) AS depth FROM closure"

MEMBERSHIP_CYCLES = _with(_BASE, _MEMBER_CLOSURE) + """
SELECT e.member AS group_name, CAST(min(c.depth) + 1 AS INTEGER) AS cycle_length
FROM edges e JOIN closure c ON c.principal = e.group_name AND c.identity_name = e.member
GROUP BY e.member"""

GROUP_SIZES = _with(_BASE, _MEMBER_CLOSURE) + """
SELECT g.group_name, g.n_direct, coalesce(l.n_leaf, 0) AS n_leaf FROM
  (SELECT group_name, count(DISTINCT member) AS n_direct FROM edges GROUP BY 1) g
LEFT JOIN
  (SELECT identity_name AS group_name, count(DISTINCT principal) AS n_leaf FROM closure
   WHERE depth >= 1 AND principal NOT IN (SELECT group_name FROM edges) GROUP BY 1) l USING (group_name)"""

GRANT_SUMMARY = """
SELECT workspace_id, coalesce(list_sort(list_distinct(list(identity_name))), []) AS identity_name
FROM manual_grants GROUP BY workspace_id"""

BOOTSTRAP_MANUAL_GRANTS = "SELECT DISTINCT workspace_id, identity_name FROM manual_grants"

VALIDATE_MANUAL_GRANTS = """
SELECT m.workspace_id, m.identity_name,
       CASE WHEN m.workspace_id IS NULL THEN 'null_id'
            WHEN CAST(TRY_CAST(m.workspace_id AS BIGINT) AS VARCHAR) IS DISTINCT FROM m.workspace_id THEN 'bad_id'
            WHEN m.identity_name IS NULL THEN 'null_identity'
            WHEN TRY_CAST(m.workspace_id AS BIGINT) NOT IN (SELECT workspace_id FROM workspaces) THEN 'unknown_tenant'
            ELSE 'ok' END AS status
FROM manual_grants m"""

REDUNDANT_MANUAL_GRANTS = _with(_BASE) + """
SELECT workspace_id, identity_name, count(*) AS n_rows FROM manual_grants m
WHERE workspace_id IS NOT NULL AND identity_name IS NOT NULL
  AND EXISTS (SELECT 1 FROM synced s WHERE CAST(s.workspace_id AS VARCHAR) = m.workspace_id
              AND s.identity_name = m.identity_name)
GROUP BY ALL"""

STALE_MANUAL_GRANTS = """
SELECT DISTINCT workspace_id, identity_name,
       CASE WHEN TRY_CAST(workspace_id AS BIGINT) IN (SELECT workspace_id FROM workspaces)
            THEN 'not_in_last_listing' ELSE 'never_listed' END AS reason
FROM manual_grants
WHERE CAST(TRY_CAST(workspace_id AS BIGINT) AS VARCHAR) = workspace_id
  AND TRY_CAST(workspace_id AS BIGINT) NOT IN (
    SELECT workspace_id FROM workspaces WHERE run_id = (SELECT max(run_id) FROM workspaces))"""

CASE_MISMATCHED_IDENTITIES = _with(_BASE) + r"""
, known AS (
  SELECT member AS k FROM group_members WHERE member IS NOT NULL
  UNION SELECT group_name FROM group_members WHERE group_name IS NOT NULL
  UNION SELECT identity_name FROM synced WHERE identity_name IS NOT NULL)
SELECT g.identity_name, g.source, list_sort(list_distinct(list(k.k))) AS matches
FROM (SELECT DISTINCT identity_name, source FROM grants WHERE identity_name IS NOT NULL) g
JOIN known k ON lower(regexp_replace(k.k, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(g.identity_name, '^\s+|\s+$', '', 'g'))
WHERE g.identity_name NOT IN (SELECT k FROM known)
GROUP BY ALL"""

LIST_TABLES = """
SELECT table_schema, table_name, max(table_type) AS table_type, count(DISTINCT column_name) AS n_columns
FROM catalog_columns WHERE table_catalog = 'ops' GROUP BY ALL"""

EXCLUDE_SCHEMAS = """
SELECT DISTINCT table_schema, table_name FROM catalog_columns
WHERE table_catalog = 'ops' AND table_schema NOT IN ('information_schema', 'default', '__internal_logging')
  AND NOT starts_with(table_schema, 'bu_')"""

_CLASSES = """
t AS (
  SELECT DISTINCT table_schema, table_name FROM catalog_columns
  WHERE table_catalog = 'ops' AND table_schema NOT IN ('information_schema', 'default', '__internal_logging')
    AND NOT starts_with(table_schema, 'bu_')),
c AS (SELECT DISTINCT table_schema, table_name, column_name, ordinal_position, data_type
      FROM catalog_columns WHERE table_catalog = 'ops'),
k AS (SELECT table_schema, table_name, first(column_name ORDER BY ordinal_position) AS tenant_column,
             first(data_type ORDER BY ordinal_position) AS tenant_type
      FROM c WHERE lower(column_name) = 'workspace_id' GROUP BY ALL),
n AS (SELECT DISTINCT table_schema, table_name FROM c
      WHERE contains(lower(data_type), 'struct<')
        AND regexp_matches(lower(data_type), '[<,]\\s*`?workspace_id`?\\s*:')),
lab AS (SELECT DISTINCT table_schema, table_name FROM c WHERE lower(column_name) = 'workspace_name'),
classes AS (
  SELECT t.table_schema, t.table_name,
         CASE WHEN k.table_name IS NOT NULL THEN 'scoped' WHEN n.table_name IS NOT NULL THEN 'refused'
              ELSE 'global' END AS kind,
         k.tenant_column, k.tenant_type,
         (k.table_name IS NOT NULL AND lab.table_name IS NOT NULL) AS renames_label
  FROM t LEFT JOIN k USING (table_schema, table_name) LEFT JOIN n USING (table_schema, table_name)
  LEFT JOIN lab USING (table_schema, table_name))
"""

CLASSIFY_TABLES = _with(_CLASSES) + "SELECT * FROM classes"

MIRROR_VIEW_COLUMNS = _with(_CLASSES) + """
SELECT 'bu_' || c.table_schema AS view_schema, 'v_' || c.table_name AS view_name,
       CAST(row_number() OVER (PARTITION BY c.table_schema, c.table_name
                               ORDER BY c.ordinal_position, c.column_name)
            + CASE WHEN k.kind = 'scoped' THEN 1 ELSE 0 END AS INTEGER) AS ordinal,
       CASE WHEN k.kind = 'scoped' AND lower(c.column_name) = 'workspace_name'
            THEN 'source_workspace_name' ELSE c.column_name END AS column_name,
       c.data_type
FROM c JOIN classes k USING (table_schema, table_name) WHERE k.kind IN ('scoped', 'global')
UNION ALL
SELECT 'bu_' || table_schema, 'v_' || table_name, 1, 'workspace_name', 'string' FROM classes WHERE kind = 'scoped'"""

_COUNTS = """
counts AS (
  SELECT 'audit_log' AS table_name, workspace_id, count(*) AS n_rows FROM audit_log GROUP BY ALL
  UNION ALL
  SELECT 'usage_log', workspace_id, count(*) FROM usage_log GROUP BY ALL)
"""

VISIBLE_ROWS_PER_PRINCIPAL = _with(_BASE, _PRINCIPALS, _COUNTS) + """
SELECT p.principal, t.table_name, coalesce(sum(c.n_rows), 0) AS visible_rows
FROM principals p CROSS JOIN (VALUES ('audit_log'), ('usage_log')) t(table_name)
LEFT JOIN matrix m ON m.principal = p.principal
LEFT JOIN counts c ON c.workspace_id = m.workspace_id AND c.table_name = t.table_name
GROUP BY ALL"""

INVISIBLE_ROWS_REPORT = _with(_BASE, _COUNTS) + """
SELECT c.table_name, c.workspace_id,
       coalesce(c.workspace_id IN (SELECT workspace_id FROM workspaces), false) AS listed, c.n_rows
FROM counts c
WHERE c.workspace_id IS NULL OR CAST(c.workspace_id AS VARCHAR) NOT IN (
  SELECT workspace_id FROM grants WHERE identity_name IS NOT NULL AND workspace_id IS NOT NULL)"""

TENANT_ACCESS_SUMMARY = _with(_BASE, _PRINCIPALS) + """
SELECT t.workspace_id, l.workspace_name,
  (SELECT count(DISTINCT identity_name) FROM synced s WHERE s.workspace_id = t.workspace_id AND identity_type = 'user') AS n_users,
  (SELECT count(DISTINCT identity_name) FROM synced s WHERE s.workspace_id = t.workspace_id AND identity_type = 'service_principal') AS n_service_principals,
  (SELECT count(DISTINCT identity_name) FROM synced s WHERE s.workspace_id = t.workspace_id AND identity_type = 'group') AS n_groups,
  (SELECT count(DISTINCT identity_name) FROM manual_grants m WHERE m.workspace_id = CAST(t.workspace_id AS VARCHAR)) AS n_manual,
  (SELECT count(DISTINCT principal) FROM matrix x WHERE x.workspace_id = t.workspace_id) AS n_principals
FROM tenants t LEFT JOIN labels l USING (workspace_id)"""

PRINCIPAL_ACCESS_SUMMARY = _with(_BASE, _PRINCIPALS) + """
SELECT p.principal, count(DISTINCT m.workspace_id) AS n_tenants,
       coalesce(list_sort(list_distinct(list(l.workspace_name))), []) AS tenant_names
FROM principals p LEFT JOIN matrix m USING (principal) LEFT JOIN labels l USING (workspace_id)
GROUP BY ALL"""

TENANTS_WITHOUT_GRANTS = _with(_BASE) + """
SELECT t.workspace_id, t.workspace_name, t.workspace_status,
  (SELECT count(*) FROM audit_log a WHERE a.workspace_id = t.workspace_id) AS audit_rows,
  (SELECT count(*) FROM usage_log u WHERE u.workspace_id = t.workspace_id) AS usage_rows
FROM tenants t
WHERE CAST(t.workspace_id AS VARCHAR) NOT IN (
  SELECT workspace_id FROM grants WHERE identity_name IS NOT NULL AND workspace_id IS NOT NULL)"""

_COMMITTED = """
committed AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev FROM complete_runs),
cpairs AS (SELECT DISTINCT run_id, workspace_id, identity_name FROM resolved
           WHERE identity_name IS NOT NULL AND run_id IN (SELECT run_id FROM complete_runs))
"""

GRANT_CHANGES_BETWEEN_RUNS = _with(_BASE, _COMMITTED) + """
SELECT c.run_id, n.workspace_id, n.identity_name, 'added' AS change
FROM committed c JOIN cpairs n ON n.run_id = c.run_id
WHERE c.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM cpairs o WHERE o.run_id = c.prev AND o.workspace_id = n.workspace_id AND o.identity_name = n.identity_name)
UNION ALL
SELECT c.run_id, o.workspace_id, o.identity_name, 'revoked'
FROM committed c JOIN cpairs o ON o.run_id = c.prev
WHERE NOT EXISTS (
  SELECT 1 FROM cpairs n WHERE n.run_id = c.run_id AND n.workspace_id = o.workspace_id AND n.identity_name = o.identity_name)"""

PRINCIPAL_ACCESS_CHANGES = _with(_BASE, _COMMITTED) + """
, all_names AS (
  SELECT member AS principal FROM group_members WHERE member IS NOT NULL
  UNION SELECT group_name FROM group_members WHERE group_name IS NOT NULL
  UNION SELECT identity_name FROM manual_grants WHERE identity_name IS NOT NULL
  UNION SELECT identity_name FROM cpairs),
""" + _CLOSURE_FROM.format(seeds="all_names") + """,
manual_pairs AS (
  SELECT DISTINCT identity_name, TRY_CAST(workspace_id AS BIGINT) AS workspace_id FROM manual_grants
  WHERE identity_name IS NOT NULL AND CAST(TRY_CAST(workspace_id AS BIGINT) AS VARCHAR) = workspace_id),
run_grants AS (
  SELECT run_id, identity_name, workspace_id FROM cpairs
  UNION ALL SELECT r.run_id, m.identity_name, m.workspace_id FROM manual_pairs m, complete_runs r),
access AS (
  SELECT DISTINCT g.run_id, c.principal, g.workspace_id FROM closure c JOIN run_grants g USING (identity_name))
SELECT x.run_id, a.principal, a.workspace_id, 'gained' AS change
FROM committed x JOIN access a ON a.run_id = x.run_id
WHERE x.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM access b WHERE b.run_id = x.prev AND b.principal = a.principal AND b.workspace_id = a.workspace_id)
UNION ALL
SELECT x.run_id, b.principal, b.workspace_id, 'lost'
FROM committed x JOIN access b ON b.run_id = x.prev
WHERE NOT EXISTS (
  SELECT 1 FROM access a WHERE a.run_id = x.run_id AND a.principal = b.principal AND a.workspace_id = b.workspace_id)"""

GRANT_AUDIT_TRAIL = _with(_BASE, _COMMITTED) + """
, idx AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS i FROM complete_runs)
SELECT p.workspace_id, p.identity_name, min(p.run_id) AS first_run_id, max(p.run_id) AS last_run_id,
       count(*) AS n_runs, max(x.i) - min(x.i) + 1 - count(*) AS n_gaps
FROM cpairs p JOIN idx x USING (run_id) GROUP BY ALL"""

CALLER_ACCESS_PATHS = _with(_BASE, _CALLER) + """
SELECT g.workspace_id, l.workspace_name, g.identity_name, CAST(c.depth AS INTEGER) AS depth, g.source
FROM (SELECT DISTINCT TRY_CAST(workspace_id AS BIGINT) AS workspace_id, identity_name, source FROM caller_grants
      WHERE CAST(TRY_CAST(workspace_id AS BIGINT) AS VARCHAR) = workspace_id) g
JOIN closure c USING (identity_name) LEFT JOIN labels l USING (workspace_id)"""

# Walks only along shortest paths (each step lands one level deeper in the
# caller's closure), then keeps the least path per identity.
EFFECTIVE_ACCESS_PATHS = _with(_BASE, _CALLER) + f"""
, walk(identity_name, path) AS (
  SELECT '{CALLER}', ['{CALLER}']
  UNION ALL
  SELECT e.group_name, list_append(w.path, e.group_name)
  FROM walk w JOIN edges e ON e.member = w.identity_name
  JOIN closure c ON c.identity_name = e.group_name AND c.depth = len(w.path)),
least AS (SELECT identity_name, min(path) AS path FROM walk GROUP BY identity_name)
SELECT g.workspace_id, l.workspace_name, g.identity_name, CAST(c.depth AS INTEGER) AS depth, g.source, p.path
FROM (SELECT DISTINCT TRY_CAST(workspace_id AS BIGINT) AS workspace_id, identity_name, source FROM caller_grants
      WHERE CAST(TRY_CAST(workspace_id AS BIGINT) AS VARCHAR) = workspace_id) g
JOIN closure c USING (identity_name) JOIN least p USING (identity_name)
LEFT JOIN labels l USING (workspace_id)"""

SYNC_HISTORY = _with(_BASE) + """
, per_run AS (
  SELECT run_id, count(DISTINCT workspace_id) AS n_listed,
         sum(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) AS n_ok,
         sum(CASE WHEN status = 'empty' THEN 1 ELSE 0 END) AS n_empty,
         sum(CASE WHEN status = 'skipped' THEN 1 ELSE 0 END) AS n_skipped,
         sum(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS n_failed,
         sum(CASE WHEN status = 'missing' THEN 1 ELSE 0 END) AS n_missing
  FROM triage GROUP BY run_id),
grant_counts AS (
  SELECT run_id, count(*) AS n FROM (
    SELECT DISTINCT run_id, workspace_id, workspace_name, identity_name, identity_type, permissions, display_name
    FROM resolved) GROUP BY run_id)
SELECT q.run_id, q.n_listed, q.n_ok, q.n_empty, q.n_skipped, q.n_failed, q.n_missing, q.tenant_rows,
       q.grants_committed,
       CASE WHEN q.last_commit IS NULL THEN NULL
            ELSE coalesce((SELECT g.n FROM grant_counts g WHERE g.run_id = q.last_commit), 0) END AS grant_rows
FROM (
  SELECT p.*,
         (SELECT count(DISTINCT workspace_id) FROM workspaces w WHERE w.run_id <= p.run_id) AS tenant_rows,
         p.run_id IN (SELECT run_id FROM complete_runs) AS grants_committed,
         (SELECT max(run_id) FROM complete_runs c WHERE c.run_id <= p.run_id) AS last_commit
  FROM per_run p) q"""

MATERIALIZE_GROUP_COPIES = _with(_BASE) + """
, account_groups AS (
  SELECT * FROM (VALUES ('all-staff'), ('platform-readers'), ('platform-admins'), ('data-stewards'),
                        ('all-analysts'), ('auditors'), ('contractors')) t(principal)),
""" + _CLOSURE_FROM.format(seeds="account_groups") + """,
grant_pairs AS (
  SELECT DISTINCT identity_name, TRY_CAST(workspace_id AS BIGINT) AS workspace_id FROM grants
  WHERE identity_name IS NOT NULL AND CAST(TRY_CAST(workspace_id AS BIGINT) AS VARCHAR) = workspace_id),
group_tenants AS (
  SELECT DISTINCT c.principal AS group_name, p.workspace_id FROM closure c JOIN grant_pairs p USING (identity_name))
SELECT g.group_name, u.record_id, l.workspace_name, u.workspace_id, u.sku_name, u.usage_date, u.usage_quantity
FROM usage_log u JOIN group_tenants g USING (workspace_id) LEFT JOIN labels l USING (workspace_id)"""

TENANT_CHANGES_BETWEEN_RUNS = """
WITH r AS (SELECT DISTINCT ON (run_id, workspace_id) run_id, workspace_id, workspace_name, workspace_status
           FROM workspaces),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev FROM (SELECT DISTINCT run_id FROM workspaces)),
now_rows AS (SELECT x.run_id, r.workspace_id, r.workspace_name, r.workspace_status
             FROM runs x JOIN r ON r.run_id = x.run_id WHERE x.prev IS NOT NULL),
old_rows AS (SELECT x.run_id, r.workspace_id, r.workspace_name, r.workspace_status
             FROM runs x JOIN r ON r.run_id = x.prev),
p AS (SELECT coalesce(n.run_id, o.run_id) AS run_id, coalesce(n.workspace_id, o.workspace_id) AS workspace_id,
             n.workspace_id IS NOT NULL AS now, o.workspace_id IS NOT NULL AS was,
             o.workspace_name AS old_name, n.workspace_name AS new_name,
             o.workspace_status AS old_status, n.workspace_status AS new_status
      FROM now_rows n FULL JOIN old_rows o ON n.run_id = o.run_id AND n.workspace_id = o.workspace_id)
SELECT run_id, workspace_id, 'created' AS change, NULL::VARCHAR AS old_value, new_name AS new_value FROM p WHERE now AND NOT was
UNION ALL SELECT run_id, workspace_id, 'deleted', old_name, NULL FROM p WHERE was AND NOT now
UNION ALL SELECT run_id, workspace_id, 'renamed', old_name, new_name FROM p
  WHERE was AND now AND old_name IS DISTINCT FROM new_name
UNION ALL SELECT run_id, workspace_id, 'status_changed', old_status, new_status FROM p
  WHERE was AND now AND old_status IS DISTINCT FROM new_status"""

TENANT_NAME_HISTORY = """
SELECT workspace_id, workspace_name, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       count(DISTINCT run_id) AS n_runs
FROM workspaces GROUP BY ALL"""

UNUSED_USER_GRANTS = _with(_BASE) + """
SELECT DISTINCT s.workspace_id, s.workspace_name, s.identity_name FROM synced s
WHERE s.identity_type = 'user' AND NOT EXISTS (
  SELECT 1 FROM audit_log a WHERE a.workspace_id = s.workspace_id AND a.actor.email = s.identity_name)"""

LOAD_TENANTS_AWS = """
SELECT account_id, aws_region, creation_time, credentials_id, deployment_name,
       managed_services_customer_managed_key_id, network_id, pricing_tier, private_access_settings_id,
       storage_configuration_id, storage_customer_managed_key_id, workspace_id, workspace_name,
       workspace_status, workspace_status_message FROM workspaces"""

LOAD_TENANTS_AZURE = """
SELECT account_id, azure_workspace_info, creation_time, deployment_name, location, pricing_tier,
       workspace_id, workspace_name, workspace_status, workspace_status_message FROM workspaces"""

TRIAGE_RESPONSES = _with(_BASE) + """
SELECT run_id, workspace_id, status, error,
       CASE WHEN status = 'ok' THEN len(assignments) ELSE 0 END AS n_assignments FROM triage"""

EXPAND_ASSIGNMENTS = _with(_BASE) + "SELECT * FROM expanded"

RESOLVE_PRINCIPALS = _with(_BASE) + "SELECT * FROM resolved"

SYNC_TENANTS = _with(_BASE) + "SELECT * FROM tenants"

SYNC_GRANTS = _with(_BASE) + "SELECT * FROM synced"

READ_PUBLISHED_USAGE_VIEW = RESTRICTED_USAGE_READ

STREAM_RESTRICTED_AUDIT = RESTRICTED_AUDIT_READ

STREAM_TENANT_UPSERTS = SYNC_TENANTS

STREAM_USAGE_ROLLUP = _RESTRICTED + """
SELECT e.workspace_name, date_trunc('hour', u.usage_start_time) AS window_start,
       count(*) AS n_records, sum(u.usage_quantity) AS total_quantity
FROM usage_log u JOIN entitled e USING (workspace_id) GROUP BY ALL"""

STREAM_AUDIT_COUNTS = """
SELECT workspace_id, date_trunc('hour', event_time) AS window_start,
       count(DISTINCT event_id) AS n_events,
       count(DISTINCT CASE WHEN status_code >= 400 THEN event_id END) AS n_failed
FROM audit_log GROUP BY ALL"""


def statements() -> dict[str, str]:
    """Job name -> DuckDB statement."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(sql, str)
            and name not in ("CALLER", "TOLERATED", "EXACT_ACTIVE_ACTORS")}
