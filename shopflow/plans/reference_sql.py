"""Reference SQL for DuckDB, stating what the batch jobs return.

Each constant is a complete query over the raw tables registered as views under their own
names (app_log, db_snapshot, db_changes, rule_changes).  They are written the direct way -
global windows, row_number per device - so that the distributed formulations in the
library are checked against a plain one.
"""

from __future__ import annotations

# ---- behaviour log ---------------------------------------------------------------------------

_PARSED = r"""
checked AS (
  SELECT seq, arrived_at, line, CASE WHEN json_valid(line) THEN line END AS j FROM app_log
),
parsed AS (
  SELECT seq, arrived_at, line, j,
    CASE
      WHEN line IS NULL THEN 'null'
      WHEN j IS NULL THEN 'not_json'
      WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
      WHEN coalesce(json_type(j, '$.common.mid') <> 'VARCHAR', true)
           OR json_extract_string(j, '$.common.mid') = '' THEN 'no_mid'
      WHEN NOT (
             (coalesce(json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT'), false)
              AND try_cast(json_extract_string(j, '$.ts') AS BIGINT) IS NOT NULL)
          OR (coalesce(json_type(j, '$.ts') = 'VARCHAR', false)
              AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]+')
              AND try_cast(json_extract_string(j, '$.ts') AS BIGINT) IS NOT NULL))
        THEN 'no_ts'
    END AS reason
  FROM checked
)"""

_RECORDS = _PARSED + r""",
records AS (
  SELECT seq, arrived_at, line, j,
    json_extract_string(j, '$.common.mid') AS mid,
    CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts,
    json_extract_string(j, '$.common.is_new') AS is_new_claimed,
    coalesce(json_extract_string(j, '$.start'), '') <> '' AS is_start,
    coalesce(json_type(j, '$.page') = 'OBJECT', false) AS has_page,
    json_extract_string(j, '$.page.page_id') AS page_id,
    json_extract_string(j, '$.page.last_page_id') AS last_page_id,
    json_extract_string(j, '$.page.item') AS item,
    CASE WHEN json_type(j, '$.page.during_ms') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(j, '$.page.during_ms') AS BIGINT) END AS during_ms,
    json_extract_string(j, '$.start.entry') AS entry,
    CASE WHEN json_type(j, '$.start.loading_ms') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(j, '$.start.loading_ms') AS BIGINT) END AS loading_ms,
    DATE '1970-01-01' + CAST(floor(CAST(json_extract_string(j, '$.ts') AS BIGINT) / 86400000) AS INTEGER)
      AS event_date
  FROM parsed WHERE reason IS NULL
),
pages AS (SELECT * FROM records WHERE NOT is_start),
visit_pages AS (
  SELECT *, coalesce(last_page_id, '') = '' AS is_entry FROM pages WHERE has_page
),
claims AS (
  SELECT seq, row_number() OVER (PARTITION BY mid ORDER BY ts, seq) AS n
  FROM records WHERE is_new_claimed = '1'
),
flags AS (
  SELECT r.seq, r.mid, r.is_new_claimed,
    CASE WHEN r.is_new_claimed = '1' THEN CASE WHEN c.n = 1 THEN '1' ELSE '0' END
         ELSE r.is_new_claimed END AS is_new
  FROM records r LEFT JOIN claims c ON r.seq = c.seq
),
displays AS (
  SELECT seq, mid, ts, event_date, page_id, i AS display_index,
         json_extract(j, '$.displays[' || i || ']') AS el
  FROM (SELECT *, unnest(range(CAST(json_array_length(j, '$.displays') AS BIGINT))) AS i
        FROM pages WHERE coalesce(json_type(j, '$.displays') = 'ARRAY', false))
),
display_rows AS (
  SELECT seq, CAST(display_index AS INTEGER) AS display_index, page_id,
    json_extract_string(el, '$.item') AS item,
    json_extract_string(el, '$.item_type') AS item_type,
    json_extract_string(el, '$.kind') AS kind,
    CASE WHEN json_type(el, '$.pos') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(el, '$.pos') AS BIGINT) END AS pos,
    mid, ts, event_date
  FROM displays
),
nexts AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(is_entry) OVER w AS next_is_entry
  FROM visit_pages WINDOW w AS (PARTITION BY mid ORDER BY ts, seq)
),
jumps AS (
  SELECT seq, mid, ts, page_id,
    CASE WHEN next_ts IS NULL OR next_ts - ts >= 10000 THEN 'timed_out'
         WHEN next_is_entry THEN 'matched' END AS reason
  FROM nexts WHERE is_entry
),
bounce AS (SELECT * FROM jumps WHERE reason IS NOT NULL),
visits AS (
  SELECT mid, visit_date, seq, ts, page_id, is_new_claimed FROM (
    SELECT mid, event_date AS visit_date, seq, ts, page_id, is_new_claimed,
      row_number() OVER (PARTITION BY mid, event_date ORDER BY ts, seq) AS n
    FROM visit_pages WHERE is_entry) WHERE n = 1
)"""

TOPIC_READ_LINES = "SELECT seq, arrived_at, line FROM app_log"

LOG_PARSE_QUARANTINE = "WITH " + _PARSED + """
SELECT seq, reason IS NULL AS valid, reason, line FROM parsed"""

NEW_VISITOR_FIX = "WITH " + _RECORDS + """
SELECT seq, mid, is_new_claimed, is_new FROM flags"""

START_LOG = "WITH " + _RECORDS + """
SELECT seq, mid, ts, entry, loading_ms FROM records WHERE is_start"""

PAGE_LOG = "WITH " + _RECORDS + """
SELECT seq, mid, ts, page_id, last_page_id, item, during_ms, has_page FROM pages"""

DISPLAY_LOG = "WITH " + _RECORDS + """
SELECT seq, display_index, page_id, item, item_type, kind, pos FROM display_rows"""

ENTRY_PAGES = "WITH " + _RECORDS + """
SELECT seq, mid, ts, page_id FROM visit_pages WHERE is_entry"""

DWD_LOG_SPLIT = "WITH " + _RECORDS + """
SELECT CASE WHEN r.is_start THEN 'start' ELSE 'page' END AS stream, r.seq,
       CAST(NULL AS INTEGER) AS display_index, r.mid, f.is_new, r.page_id, r.item, r.ts
FROM records r JOIN flags f ON r.seq = f.seq
UNION ALL
SELECT 'display', seq, display_index, NULL, NULL, page_id, item, NULL FROM display_rows
UNION ALL
SELECT 'dirty', seq, NULL, NULL, NULL, NULL, NULL, NULL FROM parsed WHERE reason IS NOT NULL"""

DWM_UNIQUE_VISIT = "WITH " + _RECORDS + """
SELECT mid, visit_date, seq, ts, page_id FROM visits"""

DWM_USER_JUMP_DETAIL = "WITH " + _RECORDS + """
SELECT seq, mid, ts, page_id, reason FROM bounce"""

BOUNCE_MATCHED = "WITH " + _RECORDS + """
SELECT seq, mid, ts, page_id FROM bounce WHERE reason = 'matched'"""

BOUNCE_TIMED_OUT = "WITH " + _RECORDS + """
SELECT seq, mid, ts, page_id FROM bounce WHERE reason = 'timed_out'"""

RAW_LOG_ARCHIVE = """
SELECT seq, DATE '1970-01-01' + CAST(floor(epoch_ms(arrived_at) / 86400000) AS INTEGER) AS arrival_date, line
FROM app_log"""

LATE_LOG_ROWS = "WITH " + _RECORDS + """
SELECT seq, mid, ts, lag_ms, lag_ms > 2000 AS late_2s, lag_ms > 172800000 AS late_2d FROM (
  SELECT seq, mid, ts,
    max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts AS lag_ms
  FROM records)
WHERE lag_ms > 2000"""

DIRTY_LOG_SUMMARY = "WITH " + _PARSED + """
SELECT DATE '1970-01-01' + CAST(floor(epoch_ms(arrived_at) / 86400000) AS INTEGER) AS arrival_date,
       reason, count(*) AS lines
FROM parsed WHERE reason IS NOT NULL GROUP BY ALL"""

BUSIEST_DEVICES = "WITH " + _RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY pages DESC, mid) AS INTEGER) AS rank, mid, pages, active_days
FROM (SELECT mid, count(*) AS pages, count(DISTINCT event_date) AS active_days FROM pages GROUP BY mid)
ORDER BY pages DESC, mid LIMIT 20"""

DAILY_UNIQUE_VISITORS = "WITH " + _RECORDS + """
SELECT v.visit_date, count(*) AS visitors,
       count(*) FILTER (WHERE f.is_new = '1') AS new_visitors,
       count(*) - count(*) FILTER (WHERE f.is_new = '1') AS returning_visitors
FROM visits v JOIN flags f ON v.seq = f.seq GROUP BY v.visit_date"""

DAILY_BOUNCE_RATE = "WITH " + _RECORDS + """
SELECT e.event_date, e.entries, coalesce(b.matched, 0) AS matched, coalesce(b.timed_out, 0) AS timed_out,
       (coalesce(b.matched, 0) + coalesce(b.timed_out, 0)) / e.entries AS bounce_rate
FROM (SELECT event_date, count(*) AS entries FROM visit_pages WHERE is_entry GROUP BY 1) e
LEFT JOIN (
  SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS event_date,
         count(*) FILTER (WHERE reason = 'matched') AS matched,
         count(*) FILTER (WHERE reason = 'timed_out') AS timed_out
  FROM bounce GROUP BY 1) b ON e.event_date = b.event_date"""

PAGE_TRANSITIONS_DAILY = "WITH " + _RECORDS + """
SELECT event_date, last_page_id, page_id, count(*) AS views, count(DISTINCT mid) AS devices
FROM pages WHERE has_page AND coalesce(last_page_id, '') <> '' GROUP BY ALL"""

DISPLAY_EXPOSURE_DAILY = "WITH " + _RECORDS + """
SELECT event_date, item, count(*) AS displays, count(DISTINCT mid) AS devices, count(DISTINCT seq) AS pages
FROM display_rows GROUP BY ALL"""

# ---- change feed -------------------------------------------------------------------------------

_ENVELOPES = r"""
raw AS (
  SELECT *, CASE WHEN json_valid("before") THEN "before" END AS bj,
         CASE WHEN json_valid("after") THEN "after" END AS aj
  FROM (SELECT DISTINCT seq, topic, op, ts_ms, "before", "after" FROM (
    SELECT seq, topic, op, ts_ms, "before", "after" FROM db_snapshot
    UNION ALL SELECT seq, topic, op, ts_ms, "before", "after" FROM db_changes))
),
classified AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(regexp_full_match(topic, '[^.]+\.[^.]+\.[^.]+'), false) THEN 'bad_topic'
      WHEN NOT coalesce(lower(op) IN ('c', 'r', 'u', 'd'), false) THEN 'bad_op'
      WHEN NOT ("before" IS NULL OR coalesce(json_type(bj) = 'OBJECT', false))
        OR NOT ("after" IS NULL OR coalesce(json_type(aj) = 'OBJECT', false)) THEN 'bad_image'
    END AS reason
  FROM raw
),
envelopes AS (
  SELECT seq, split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name,
    CASE lower(op) WHEN 'c' THEN 'insert' WHEN 'r' THEN 'insert' WHEN 'u' THEN 'update'
                   WHEN 'd' THEN 'delete' END AS type,
    coalesce(json_transform(CASE WHEN reason IS NULL THEN bj END, '"MAP(VARCHAR, VARCHAR)"'), MAP {}) AS "before",
    coalesce(json_transform(CASE WHEN reason IS NULL THEN aj END, '"MAP(VARCHAR, VARCHAR)"'), MAP {}) AS "after",
    ts_ms
  FROM classified WHERE reason IS NULL
),
shop AS (SELECT * FROM envelopes WHERE database = 'shop')"""

_RULES = _ENVELOPES + r""",
rule_raw AS (
  SELECT *, CASE WHEN json_valid("before") THEN "before" END AS bj,
         CASE WHEN json_valid("after") THEN "after" END AS aj
  FROM rule_changes
),
rule_ok AS (
  SELECT *, coalesce(regexp_full_match(topic, '[^.]+\.[^.]+\.[^.]+'), false)
    AND coalesce(lower(op) IN ('c', 'r', 'u', 'd'), false)
    AND ("before" IS NULL OR coalesce(json_type(bj) = 'OBJECT', false))
    AND ("after" IS NULL OR coalesce(json_type(aj) = 'OBJECT', false)) AS ok
  FROM rule_raw
),
rule_env AS (
  SELECT seq, ts_ms,
    CASE lower(op) WHEN 'c' THEN 'insert' WHEN 'r' THEN 'insert' WHEN 'u' THEN 'update'
                   WHEN 'd' THEN 'delete' END AS type,
    coalesce(json_transform(CASE WHEN ok THEN bj END, '"MAP(VARCHAR, VARCHAR)"'), MAP {}) AS b,
    coalesce(json_transform(CASE WHEN ok THEN aj END, '"MAP(VARCHAR, VARCHAR)"'), MAP {}) AS a
  FROM rule_ok WHERE ok
),
rule_events AS (
  SELECT seq, ts_ms, a['source_table'] AS source_table, a['operate_type'] AS operate_type,
         'set' AS action, a AS rule
  FROM rule_env WHERE type IN ('insert', 'update')
  UNION ALL
  SELECT seq, ts_ms, b['source_table'], b['operate_type'], 'remove', NULL
  FROM rule_env
  WHERE type = 'delete'
     OR (type = 'update' AND (b['source_table'] IS DISTINCT FROM a['source_table']
                              OR b['operate_type'] IS DISTINCT FROM a['operate_type']))
),
live_rules AS (
  SELECT source_table, operate_type, rule['sink_type'] AS sink_type, rule['sink_table'] AS sink_table,
    rule['sink_columns'] AS sink_columns,
    CASE WHEN coalesce(rule['primary_key'], '') = '' THEN 'id' ELSE rule['primary_key'] END AS primary_key,
    rule['sink_extend'] AS sink_extend, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY source_table, operate_type ORDER BY seq DESC) AS n
        FROM rule_events WHERE source_table IS NOT NULL AND operate_type IS NOT NULL)
  WHERE n = 1 AND action = 'set'
),
routed AS (
  SELECT e.*, r.sink_type, r.sink_columns, r.primary_key,
    CASE r.sink_type WHEN 'kafka' THEN 'fact' WHEN 'hbase' THEN 'dim' ELSE 'unrouted' END AS route,
    CASE WHEN r.sink_type IN ('kafka', 'hbase') THEN r.sink_table END AS sink_table,
    CASE WHEN r.sink_type = 'hbase' THEN
      map_from_entries(list_filter(map_entries(e."after"),
        lambda x: list_contains(list_filter(string_split(coalesce(r.sink_columns, ''), ','), lambda y: y <> ''), x.key)))
      ELSE e."after" END AS payload,
    CASE WHEN r.sink_type IS NULL THEN 'no_rule'
         WHEN r.sink_type NOT IN ('kafka', 'hbase') THEN 'unsupported_sink' END AS reason
  FROM shop e LEFT JOIN live_rules r ON e.table_name = r.source_table AND e.type = r.operate_type
  WHERE e.type IS DISTINCT FROM 'delete'
),
cells AS (
  SELECT sink_table, pk, column_name, value FROM (
    SELECT sink_table, pk, c.key AS column_name, c.value AS value,
      row_number() OVER (PARTITION BY sink_table, pk, c.key ORDER BY seq DESC) AS n
    FROM (SELECT seq, sink_table, payload[primary_key] AS pk, unnest(map_entries(payload)) AS c
          FROM routed WHERE route = 'dim')
    WHERE pk IS NOT NULL)
  WHERE n = 1
)"""

CDC_PARSE_QUARANTINE = "WITH " + _ENVELOPES + """
SELECT seq, topic, op, reason FROM classified WHERE reason IS NOT NULL"""

CDC_DROP_DELETES = "WITH " + _ENVELOPES + """
SELECT seq, table_name, type FROM shop WHERE type IS DISTINCT FROM 'delete'"""

ROUTING_RULES_LATEST = "WITH " + _RULES + """
SELECT source_table, operate_type, sink_type, sink_table, sink_columns, primary_key, sink_extend, seq
FROM live_rules"""

DWD_DB_ROUTE = "WITH " + _RULES + """
SELECT seq, table_name, type, route, sink_table, list_sort(map_keys(payload)) AS columns FROM routed"""

UNROUTED_CHANGES = "WITH " + _RULES + """
SELECT seq, table_name, type, reason FROM routed WHERE route = 'unrouted'"""

DIM_SCHEMAS = "WITH " + _RULES + """
SELECT sink_table, column_name, bool_or(column_name = primary_key) AS is_key FROM (
  SELECT sink_table, primary_key, unnest(list_filter(string_split(coalesce(sink_columns, ''), ','), lambda y: y <> ''))
    AS column_name
  FROM live_rules WHERE sink_type = 'hbase')
GROUP BY ALL"""

DIM_TABLES_BUILD = "WITH " + _RULES + """
SELECT sink_table, pk, column_name, value FROM cells"""

ROUTE_VOLUME_DAILY = "WITH " + _RULES + """
SELECT DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS commit_date, table_name, route,
       count(*) AS changes
FROM routed GROUP BY ALL"""

CDC_TABLE_CURRENT = "WITH " + _ENVELOPES + """
SELECT k AS id, a['tm_name'] AS tm_name, a['logo_url'] AS logo_url FROM (
  SELECT k, type, "after" AS a, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS n FROM (
    SELECT *, CASE WHEN type = 'delete' THEN "before"['id'] ELSE "after"['id'] END AS k
    FROM shop WHERE table_name = 'base_trademark') WHERE k IS NOT NULL)
WHERE n = 1 AND type <> 'delete'"""

CDC_RETRACT_STREAM = "WITH " + _ENVELOPES + """,
t AS (SELECT * FROM shop WHERE table_name = 'base_trademark')
SELECT seq, 0 AS step, true AS is_add, "after"['id'] AS id, "after"['tm_name'] AS tm_name,
       "after"['logo_url'] AS logo_url FROM t WHERE type = 'insert'
UNION ALL
SELECT seq, 0, false, "before"['id'], "before"['tm_name'], "before"['logo_url'] FROM t
WHERE type IN ('delete', 'update')
UNION ALL
SELECT seq, 1, true, "after"['id'], "after"['tm_name'], "after"['logo_url'] FROM t WHERE type = 'update'"""

# ---- orders ------------------------------------------------------------------------------------------

_ORDERS = _RULES + r""",
facts AS (SELECT seq, table_name, "after" AS a FROM shop WHERE type = 'insert'),
typed AS (
  SELECT seq, table_name, a,
    CASE WHEN regexp_full_match(a['create_time'],
                '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN epoch_ms(try_strptime(a['create_time'], '%Y-%m-%d %H:%M:%S')) END AS create_ts
  FROM facts
),
orders AS (
  SELECT seq,
    CAST(a['id'] AS BIGINT) AS id, CAST(a['province_id'] AS BIGINT) AS province_id,
    CAST(a['user_id'] AS BIGINT) AS user_id, a['order_status'] AS order_status,
    CAST(CAST(a['total_amount'] AS DECIMAL(38, 18)) AS DECIMAL(16, 2)) AS total_amount,
    CAST(CAST(a['activity_reduce_amount'] AS DECIMAL(38, 18)) AS DECIMAL(16, 2)) AS activity_reduce_amount,
    CAST(CAST(a['coupon_reduce_amount'] AS DECIMAL(38, 18)) AS DECIMAL(16, 2)) AS coupon_reduce_amount,
    CAST(CAST(a['original_total_amount'] AS DECIMAL(38, 18)) AS DECIMAL(16, 2)) AS original_total_amount,
    CAST(CAST(a['feight_fee'] AS DECIMAL(38, 18)) AS DECIMAL(16, 2)) AS feight_fee,
    a['expire_time'] AS expire_time, a['create_time'] AS create_time, a['operate_time'] AS operate_time,
    substr(a['create_time'], 1, 10) AS create_date, substr(a['create_time'], 12, 2) AS create_hour,
    create_ts
  FROM typed
  WHERE table_name = 'order_info' AND a['id'] IS NOT NULL AND create_ts IS NOT NULL
    AND list_bool_and(list_transform(['id', 'province_id', 'user_id'],
          lambda k: a[k] IS NULL OR (regexp_full_match(a[k], '-?[0-9]+') AND try_cast(a[k] AS BIGINT) IS NOT NULL)))
    AND list_bool_and(list_transform(['total_amount', 'activity_reduce_amount', 'coupon_reduce_amount',
                                      'original_total_amount', 'feight_fee'],
          lambda k: a[k] IS NULL OR (try_cast(a[k] AS DECIMAL(38, 18)) IS NOT NULL
                                AND try_cast(a[k] AS DECIMAL(38, 18)) = round(try_cast(a[k] AS DECIMAL(38, 18)), 2)
                                AND abs(try_cast(a[k] AS DECIMAL(38, 18))) < 100000000000000)))
),
details AS (
  SELECT seq,
    CAST(a['id'] AS BIGINT) AS id, CAST(a['order_id'] AS BIGINT) AS order_id,
    CAST(a['sku_id'] AS BIGINT) AS sku_id, a['sku_name'] AS sku_name,
    CAST(CAST(a['order_price'] AS DECIMAL(38, 18)) AS DECIMAL(16, 2)) AS order_price,
    CAST(a['sku_num'] AS BIGINT) AS sku_num, a['create_time'] AS create_time,
    CAST(CAST(a['split_total_amount'] AS DECIMAL(38, 18)) AS DECIMAL(16, 2)) AS split_total_amount,
    CAST(CAST(a['split_activity_amount'] AS DECIMAL(38, 18)) AS DECIMAL(16, 2)) AS split_activity_amount,
    CAST(CAST(a['split_coupon_amount'] AS DECIMAL(38, 18)) AS DECIMAL(16, 2)) AS split_coupon_amount,
    create_ts
  FROM typed
  WHERE table_name = 'order_detail' AND a['id'] IS NOT NULL AND create_ts IS NOT NULL
    AND list_bool_and(list_transform(['id', 'order_id', 'sku_id', 'sku_num'],
          lambda k: a[k] IS NULL OR (regexp_full_match(a[k], '-?[0-9]+') AND try_cast(a[k] AS BIGINT) IS NOT NULL)))
    AND list_bool_and(list_transform(['order_price', 'split_total_amount', 'split_activity_amount',
                                      'split_coupon_amount'],
          lambda k: a[k] IS NULL OR (try_cast(a[k] AS DECIMAL(38, 18)) IS NOT NULL
                                AND try_cast(a[k] AS DECIMAL(38, 18)) = round(try_cast(a[k] AS DECIMAL(38, 18)), 2)
                                AND abs(try_cast(a[k] AS DECIMAL(38, 18))) < 100000000000000)))
),
payments AS (
  SELECT seq,
    CAST(a['id'] AS BIGINT) AS id, CAST(a['order_id'] AS BIGINT) AS order_id,
    CAST(a['user_id'] AS BIGINT) AS user_id, a['subject'] AS subject, a['payment_type'] AS payment_type,
    CAST(CAST(a['total_amount'] AS DECIMAL(38, 18)) AS DECIMAL(16, 2)) AS total_amount,
    a['create_time'] AS create_time, a['callback_time'] AS callback_time, create_ts
  FROM typed
  WHERE table_name = 'payment_info' AND a['id'] IS NOT NULL AND create_ts IS NOT NULL
    AND list_bool_and(list_transform(['id', 'order_id', 'user_id'],
          lambda k: a[k] IS NULL OR (regexp_full_match(a[k], '-?[0-9]+') AND try_cast(a[k] AS BIGINT) IS NOT NULL)))
    AND (a['total_amount'] IS NULL OR (try_cast(a['total_amount'] AS DECIMAL(38, 18)) IS NOT NULL
         AND try_cast(a['total_amount'] AS DECIMAL(38, 18)) = round(try_cast(a['total_amount'] AS DECIMAL(38, 18)), 2)
         AND abs(try_cast(a['total_amount'] AS DECIMAL(38, 18))) < 100000000000000))
),
joined AS (
  SELECT o.id AS order_id, o.order_status, o.create_time, o.create_date, o.create_hour, o.province_id,
    o.user_id, o.total_amount, o.activity_reduce_amount, o.coupon_reduce_amount, o.original_total_amount,
    o.feight_fee, d.id AS detail_id, d.sku_id, d.sku_name, d.order_price, d.sku_num,
    d.split_activity_amount, d.split_coupon_amount, d.split_total_amount, o.create_ts AS order_ts
  FROM orders o JOIN details d
    ON d.order_id = o.id AND d.create_ts BETWEEN o.create_ts - 2000 AND o.create_ts + 2000
),
dim_user AS (SELECT pk, max(CASE WHEN column_name = 'gender' THEN value END) AS gender,
                    max(CASE WHEN column_name = 'birthday' THEN value END) AS birthday
             FROM cells WHERE sink_table = 'dim_user_info' GROUP BY pk),
dim_province AS (SELECT pk, max(CASE WHEN column_name = 'name' THEN value END) AS name,
                        max(CASE WHEN column_name = 'area_code' THEN value END) AS area_code,
                        max(CASE WHEN column_name = 'iso_code' THEN value END) AS iso_code,
                        max(CASE WHEN column_name = 'iso_3166_2' THEN value END) AS iso_3166_2
                 FROM cells WHERE sink_table = 'dim_base_province' GROUP BY pk),
dim_sku AS (SELECT pk, max(CASE WHEN column_name = 'sku_name' THEN value END) AS sku_name,
                   max(CASE WHEN column_name = 'spu_id' THEN value END) AS spu_id,
                   max(CASE WHEN column_name = 'tm_id' THEN value END) AS tm_id,
                   max(CASE WHEN column_name = 'category3_id' THEN value END) AS category3_id
            FROM cells WHERE sink_table = 'dim_sku_info' GROUP BY pk),
dim_spu AS (SELECT pk, max(CASE WHEN column_name = 'spu_name' THEN value END) AS spu_name
            FROM cells WHERE sink_table = 'dim_spu_info' GROUP BY pk),
dim_cat AS (SELECT pk, max(CASE WHEN column_name = 'name' THEN value END) AS name
            FROM cells WHERE sink_table = 'dim_base_category3' GROUP BY pk),
dim_tm AS (SELECT pk, max(CASE WHEN column_name = 'tm_name' THEN value END) AS tm_name
           FROM cells WHERE sink_table = 'dim_base_trademark' GROUP BY pk),
wide1 AS (
  SELECT j.*, u.pk IS NOT NULL AS user_found, u.gender AS user_gender,
    CAST(trunc((1781481600000 - CASE
        WHEN regexp_full_match(u.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          THEN epoch_ms(try_strptime(u.birthday, '%Y-%m-%d'))
        WHEN regexp_full_match(u.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
          THEN epoch_ms(try_strptime(u.birthday, '%Y-%m-%d %H:%M:%S')) END) / 31536000000) AS INTEGER) AS user_age,
    p.pk IS NOT NULL AS province_found, p.name AS province_name, p.area_code AS province_area_code,
    p.iso_code AS province_iso_code, p.iso_3166_2 AS province_3166_2_code,
    s.pk IS NOT NULL AS sku_found,
    CASE WHEN s.pk IS NOT NULL THEN s.sku_name ELSE j.sku_name END AS sku_name2,
    CASE WHEN regexp_full_match(s.spu_id, '-?[0-9]+') THEN try_cast(s.spu_id AS BIGINT) END AS spu_id,
    CASE WHEN regexp_full_match(s.tm_id, '-?[0-9]+') THEN try_cast(s.tm_id AS BIGINT) END AS tm_id,
    CASE WHEN regexp_full_match(s.category3_id, '-?[0-9]+') THEN try_cast(s.category3_id AS BIGINT) END
      AS category3_id
  FROM joined j
  LEFT JOIN dim_user u ON CAST(j.user_id AS VARCHAR) = u.pk
  LEFT JOIN dim_province p ON CAST(j.province_id AS VARCHAR) = p.pk
  LEFT JOIN dim_sku s ON CAST(j.sku_id AS VARCHAR) = s.pk
),
wide_rows AS (
  SELECT w.* EXCLUDE (sku_name, sku_name2), w.sku_name2 AS sku_name,
    sp.pk IS NOT NULL AS spu_found, sp.spu_name, c.pk IS NOT NULL AS category3_found, c.name AS category3_name,
    t.pk IS NOT NULL AS trademark_found, t.tm_name
  FROM wide1 w
  LEFT JOIN dim_spu sp ON CAST(w.spu_id AS VARCHAR) = sp.pk
  LEFT JOIN dim_cat c ON CAST(w.category3_id AS VARCHAR) = c.pk
  LEFT JOIN dim_tm t ON CAST(w.tm_id AS VARCHAR) = t.pk
),
wide AS (
  SELECT order_id, order_status, create_time, create_date, create_hour, province_id, user_id, total_amount,
    activity_reduce_amount, coupon_reduce_amount, original_total_amount, feight_fee, detail_id, sku_id,
    sku_name, order_price, sku_num, split_activity_amount, split_coupon_amount, split_total_amount,
    user_age, user_gender, province_name, province_area_code, province_iso_code, province_3166_2_code,
    spu_id, tm_id, category3_id, spu_name, tm_name, category3_name,
    CAST(NULL AS DECIMAL(16, 2)) AS split_feight_fee, CAST(NULL AS VARCHAR) AS expire_time,
    CAST(NULL AS VARCHAR) AS operate_time
  FROM wide_rows
)"""

ORDER_INFO_PARSE = "WITH " + _ORDERS + """
SELECT * FROM orders"""

ORDER_DETAIL_PARSE = "WITH " + _ORDERS + """
SELECT * FROM details"""

PAYMENT_INFO_PARSE = "WITH " + _ORDERS + """
SELECT * FROM payments"""

ORDER_DETAIL_INTERVAL_JOIN = "WITH " + _ORDERS + """
SELECT * EXCLUDE (order_ts) FROM joined"""

ORDER_DETAIL_JOIN_MISSES = "WITH " + _ORDERS + """
SELECT d.seq, d.id AS detail_id, d.order_id,
  CASE WHEN EXISTS (SELECT 1 FROM orders o WHERE o.id = d.order_id) THEN 'outside_window' ELSE 'no_order' END
    AS reason
FROM details d
WHERE NOT EXISTS (SELECT 1 FROM joined j WHERE j.detail_id = d.id AND j.order_id = d.order_id)"""

DWM_ORDER_WIDE = "WITH " + _ORDERS + """
SELECT * FROM wide"""

ORDER_WIDE_LOOKUP_MISSES = "WITH " + _ORDERS + """
SELECT 'user' AS dimension, count(*) FILTER (WHERE user_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE user_id IS NOT NULL AND NOT user_found) AS misses FROM wide_rows
UNION ALL SELECT 'province', count(*) FILTER (WHERE province_id IS NULL),
       count(*) FILTER (WHERE province_id IS NOT NULL AND NOT province_found) FROM wide_rows
UNION ALL SELECT 'sku', count(*) FILTER (WHERE sku_id IS NULL),
       count(*) FILTER (WHERE sku_id IS NOT NULL AND NOT sku_found) FROM wide_rows
UNION ALL SELECT 'spu', count(*) FILTER (WHERE spu_id IS NULL),
       count(*) FILTER (WHERE spu_id IS NOT NULL AND NOT spu_found) FROM wide_rows
UNION ALL SELECT 'category3', count(*) FILTER (WHERE category3_id IS NULL),
       count(*) FILTER (WHERE category3_id IS NOT NULL AND NOT category3_found) FROM wide_rows
UNION ALL SELECT 'trademark', count(*) FILTER (WHERE tm_id IS NULL),
       count(*) FILTER (WHERE tm_id IS NOT NULL AND NOT trademark_found) FROM wide_rows"""

DWM_PAYMENT_WIDE = "WITH " + _ORDERS + """
SELECT p.id AS payment_id, p.subject, p.payment_type, p.create_time AS payment_create_time, p.callback_time,
  w.create_time AS order_create_time, p.order_id, w.order_status, w.province_id, p.user_id, p.total_amount,
  w.activity_reduce_amount, w.coupon_reduce_amount, w.original_total_amount, w.feight_fee, w.detail_id,
  w.sku_id, w.sku_name, w.order_price, w.sku_num, w.split_activity_amount, w.split_coupon_amount,
  w.split_total_amount, w.user_age, w.user_gender, w.province_name, w.province_area_code,
  w.province_iso_code, w.province_3166_2_code, w.spu_id, w.tm_id, w.category3_id, w.spu_name, w.tm_name,
  w.category3_name, CAST(NULL AS DECIMAL(16, 2)) AS split_feight_fee
FROM payments p JOIN wide_rows w
  ON w.order_id = p.order_id AND p.create_ts BETWEEN w.order_ts AND w.order_ts + 900000"""

PROVINCE_DAILY_ORDERS = "WITH " + _ORDERS + """
SELECT create_date, province_id, max(province_name) AS province_name, count(*) AS orders,
  CAST(sum(total_amount) AS DECIMAL(26, 2)) AS order_amount, sum(lines) AS lines,
  CAST(sum(line_amount) AS DECIMAL(26, 2)) AS line_amount
FROM (SELECT create_date, province_id, order_id, max(province_name) AS province_name,
             max(total_amount) AS total_amount, count(*) AS lines, sum(split_total_amount) AS line_amount
      FROM wide GROUP BY ALL)
GROUP BY create_date, province_id"""

SKU_DAILY_SALES = "WITH " + _ORDERS + """
SELECT create_date, sku_id, sum(sku_num) AS units, CAST(sum(split_total_amount) AS DECIMAL(26, 2)) AS amount,
       count(DISTINCT order_id) AS orders
FROM wide GROUP BY ALL"""

TOP_SKUS_DAILY = SKU_DAILY_SALES.replace("WITH ", "WITH sales AS (WITH ", 1) + """)
SELECT create_date, CAST(rank AS INTEGER) AS rank, sku_id, amount, units FROM (
  SELECT *, row_number() OVER (PARTITION BY create_date ORDER BY amount DESC, sku_id) AS rank
  FROM sales WHERE amount IS NOT NULL)
WHERE rank <= 10"""

CATEGORY_TRADEMARK_SALES = "WITH " + _ORDERS + """
SELECT category3_id, tm_id, max(category3_name) AS category3_name, max(tm_name) AS tm_name,
       sum(sku_num) AS units, CAST(sum(split_total_amount) AS DECIMAL(26, 2)) AS amount,
       count(DISTINCT order_id) AS orders
FROM wide GROUP BY category3_id, tm_id"""

ORDER_PAYMENT_CONVERSION = "WITH " + _ORDERS + """
SELECT create_date, count(DISTINCT id) AS orders,
  count(DISTINCT id) FILTER (WHERE paid) AS paid_in_time,
  count(DISTINCT id) FILTER (WHERE paid) / count(DISTINCT id) AS conversion
FROM (SELECT o.id, o.create_date,
        EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id
                  AND p.create_ts BETWEEN o.create_ts AND o.create_ts + 900000) AS paid
      FROM orders o)
GROUP BY create_date"""

HOURLY_ORDERS = "WITH " + _ORDERS + """
SELECT create_date, create_hour, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(26, 2)) AS amount
FROM orders GROUP BY ALL"""

USER_DEMOGRAPHIC_ORDERS = "WITH " + _ORDERS + """
SELECT user_gender,
  CASE WHEN user_age IS NULL THEN NULL WHEN user_age < 18 THEN 'under_18' WHEN user_age < 25 THEN '18_24'
       WHEN user_age < 35 THEN '25_34' WHEN user_age < 50 THEN '35_49' ELSE '50_plus' END AS age_band,
  count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(26, 2)) AS amount
FROM (SELECT order_id, max(user_gender) AS user_gender, max(user_age) AS user_age,
             max(total_amount) AS total_amount FROM wide GROUP BY order_id)
GROUP BY ALL"""


def all_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(sql, str)}

ORDER_STATUS_CHANGES = "WITH " + _ENVELOPES + """
SELECT seq, CAST(coalesce("after"['id'], "before"['id']) AS BIGINT) AS order_id,
  "before"['order_status'] AS old_status, "after"['order_status'] AS new_status,
  "after"['operate_time'] AS operate_time, ts_ms
FROM shop
WHERE table_name = 'order_info' AND type = 'update'
  AND "before"['order_status'] IS DISTINCT FROM "after"['order_status']
  AND regexp_full_match(coalesce("after"['id'], "before"['id']), '-?[0-9]+')"""

DWD_DB_ROUTE_LIVE_RULES = "WITH " + _RULES + r""",
as_of AS (
  SELECT e.seq AS change_seq, ev.action, ev.rule,
    row_number() OVER (PARTITION BY e.seq ORDER BY ev.ts_ms DESC, ev.seq DESC) AS n
  FROM shop e JOIN rule_events ev
    ON ev.source_table = e.table_name AND ev.operate_type = e.type AND ev.ts_ms <= e.ts_ms
  WHERE e.type IS DISTINCT FROM 'delete'
),
in_force AS (SELECT change_seq, rule FROM as_of WHERE n = 1 AND action = 'set'),
routed_then AS (
  SELECT e.seq, e.table_name, e.type,
    CASE i.rule['sink_type'] WHEN 'kafka' THEN 'fact' WHEN 'hbase' THEN 'dim' ELSE 'unrouted' END AS route,
    CASE WHEN i.rule['sink_type'] IN ('kafka', 'hbase') THEN i.rule['sink_table'] END AS sink_table,
    CASE WHEN i.rule['sink_type'] = 'hbase' THEN
      map_from_entries(list_filter(map_entries(e."after"),
        lambda x: list_contains(list_filter(string_split(coalesce(i.rule['sink_columns'], ''), ','), lambda y: y <> ''), x.key)))
      ELSE e."after" END AS payload
  FROM shop e LEFT JOIN in_force i ON i.change_seq = e.seq
  WHERE e.type IS DISTINCT FROM 'delete'
)
SELECT seq, table_name, type, route, sink_table, list_sort(map_keys(payload)) AS columns FROM routed_then"""

DIM_CELL_HISTORY = "WITH " + _RULES + """
SELECT sink_table, pk, column_name, value, ts_ms AS valid_from_ms,
  lead(ts_ms) OVER (PARTITION BY sink_table, pk, column_name ORDER BY seq) AS valid_to_ms, seq
FROM (SELECT *, row_number() OVER w AS version, lag(value) OVER w AS earlier
      FROM (SELECT seq, ts_ms, sink_table, payload[primary_key] AS pk, unnest(map_entries(payload)) AS c
            FROM routed WHERE route = 'dim') t, LATERAL (SELECT c.key AS column_name, c.value AS value)
      WHERE pk IS NOT NULL
      WINDOW w AS (PARTITION BY sink_table, pk, column_name ORDER BY seq))
WHERE version = 1 OR earlier IS DISTINCT FROM value"""


# ---- visits and baskets ----------------------------------------------------------------------

DWM_VISIT_DETAIL = "WITH " + _RECORDS + """,
numbered AS (
  SELECT *, count(*) FILTER (WHERE is_entry) OVER (PARTITION BY mid ORDER BY ts, seq) AS visit FROM visit_pages
)
SELECT arg_min(seq, (ts, seq)) AS seq, mid, visit > 0 AS has_entry, min(ts) AS start_ts, max(ts) AS end_ts,
  count(*) AS pages, list(page_id ORDER BY ts, seq) AS path
FROM numbered GROUP BY mid, visit"""

ORDER_CHANNEL_ATTRIBUTION = "WITH seen AS (WITH " + _RECORDS + """
SELECT seq AS touch_seq, ts AS touch_ts, mid, page_id, json_extract_string(j, '$.common.ch') AS ch,
  json_extract_string(j, '$.common.uid') AS uid FROM visit_pages),
placed AS (WITH """ + _ORDERS + """
SELECT seq, id AS order_id, user_id, total_amount, create_ts FROM orders)
SELECT seq, order_id, user_id, total_amount, touch_seq, touch_ts, mid, page_id, ch FROM (
  SELECT *, row_number() OVER (PARTITION BY seq ORDER BY touch_ts DESC NULLS LAST, touch_seq DESC) AS n
  FROM placed LEFT JOIN seen ON uid = CAST(user_id AS VARCHAR) AND touch_ts <= create_ts)
WHERE n = 1"""

SKU_BOUGHT_TOGETHER = "WITH " + _ORDERS + """,
baskets AS (SELECT DISTINCT order_id, sku_id FROM details WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
held AS (SELECT sku_id, count(*) AS n FROM baskets GROUP BY sku_id)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS baskets_both, any_value(ha.n) AS baskets_a, any_value(hb.n) AS baskets_b,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(any_value(ha.n) AS DOUBLE) * any_value(hb.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
JOIN held ha ON ha.sku_id = a.sku_id JOIN held hb ON hb.sku_id = b.sku_id
GROUP BY a.sku_id, b.sku_id"""
