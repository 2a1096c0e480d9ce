"""Reference SQL for the batch queries, written for DuckDB over the landed tables.

Each constant is a self-contained statement over views named like the
tables (``interaction_log``, ``content_changelog``, ``feature_log``,
``operator_metrics``, ``lookup_requests``). They restate each query's
definition on a single machine, in a second engine, so tests can check
the distributed plans row for row. They are tests, not the implementation.
"""

# Strict decoding of the interaction log: valid UTF-8, exactly one JSON object
# without repeated member names, and an ISO UTC timestamp naming a real instant.
_INTERACTION_FIELDS = r"""
interaction_raw AS (
    SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS log_time, value FROM interaction_log
), interaction_text AS (
    SELECT *, try(decode(value)) AS txt FROM interaction_raw
), interaction_obj AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                    AND len(json_keys(txt)) = len(list_distinct(json_keys(txt))) THEN txt END AS obj
    FROM interaction_text
), interaction_fields AS (
    SELECT "partition", "offset", log_time, value, txt, obj,
           CASE WHEN json_type(obj, '$.user_id') = 'VARCHAR' THEN json_extract_string(obj, '$.user_id') END AS user_id,
           CASE WHEN json_type(obj, '$.content_id') = 'VARCHAR' THEN json_extract_string(obj, '$.content_id') END AS content_id,
           CASE WHEN json_type(obj, '$.event_type') = 'VARCHAR' THEN json_extract_string(obj, '$.event_type') END AS event_type,
           CASE WHEN json_type(obj, '$.dwell_time_ms') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract_string(obj, '$.dwell_time_ms') AS BIGINT) BETWEEN -2147483648 AND 2147483647
                THEN TRY_CAST(json_extract_string(obj, '$.dwell_time_ms') AS BIGINT)::INTEGER END AS dwell_time_ms,
           CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR' THEN json_extract_string(obj, '$.timestamp') END AS event_time
    FROM interaction_obj
), interaction_decoded AS (
    SELECT *,
           CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
                 AND try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
                THEN (try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
                      + to_microseconds(COALESCE(TRY_CAST(rpad(substr(regexp_extract(event_time, '\.(\d+)Z$', 1), 1, 6), 6, '0') AS BIGINT), 0)))
           END AS row_time
    FROM interaction_fields
), events AS (
    SELECT "partition", "offset", log_time, user_id, content_id, event_type, dwell_time_ms, event_time, row_time
    FROM interaction_decoded WHERE row_time IS NOT NULL
)"""

# Decoded events, one per distinct record that decodes.
DECODED_EVENTS_SQL = "WITH" + _INTERACTION_FIELDS + "\nSELECT * FROM events"

# Quarantined interaction records with the first reason each fails.
REJECTED_INTERACTIONS_SQL = "WITH" + _INTERACTION_FIELDS + r"""
SELECT "partition", "offset", log_time,
       CASE WHEN value IS NULL THEN 'null_value' WHEN txt IS NULL THEN 'bad_utf8'
            WHEN obj IS NULL THEN 'bad_json' ELSE 'bad_timestamp' END AS reason,
       value
FROM interaction_decoded WHERE row_time IS NULL"""

# Hourly windows per user with the counts both user features rest on.
_USER_HOURS = r""", user_hours AS (
    SELECT user_id AS entity_id, epoch_us(row_time) // 3600000000 AS h,
           count(*) AS events, count(*) FILTER (WHERE event_type = 'click') AS clicks,
           count(dwell_time_ms) AS dwell_events, COALESCE(sum(dwell_time_ms), 0)::BIGINT AS dwell_sum
    FROM events WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY ALL
), user_rates AS (
    SELECT entity_id,
           strftime(make_timestamp((h + 1) * 3600000000 - 1000000), '%Y-%m-%dT%H:%M:%SZ') AS computed_at,
           events, clicks, dwell_events, dwell_sum, clicks / events AS click_rate,
           CASE WHEN dwell_events > 0 THEN (sign(dwell_sum) * (abs(dwell_sum) // dwell_events))::BIGINT END AS avg_dwell_time
    FROM user_hours
)"""

# Both hourly user features with their counts.
USER_HOUR_FEATURES_SQL = "WITH" + _INTERACTION_FIELDS + _USER_HOURS + """
SELECT entity_id, computed_at, events, clicks, dwell_events, dwell_sum, click_rate, avg_dwell_time FROM user_rates"""

# Share of clicks among a user's events per hour.
CLICK_RATE_SQL = "WITH" + _INTERACTION_FIELDS + _USER_HOURS + """
SELECT entity_id, computed_at, click_rate FROM user_rates"""

# Truncated integer mean dwell per user and hour.
AVG_DWELL_TIME_SQL = "WITH" + _INTERACTION_FIELDS + _USER_HOURS + """
SELECT entity_id, computed_at, avg_dwell_time FROM user_rates"""

# Sliding 15-minute windows every 5 minutes per content item.
_ENGAGEMENT = r""", content_windows AS (
    SELECT content_id AS entity_id, (epoch_us(row_time) // 300000000 - k) * 300000000 AS s,
           count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
           count(*) FILTER (WHERE event_type IN ('like', 'share')) AS engaged
    FROM events, range(3) AS r(k) WHERE content_id IS NOT NULL AND content_id <> '' GROUP BY ALL
), engagement AS (
    SELECT entity_id, s,
           strftime(make_timestamp(s + 900000000 - 1000000), '%Y-%m-%dT%H:%M:%SZ') AS computed_at,
           CASE WHEN views = 0 THEN 0.0 ELSE engaged / views END AS engagement_rate
    FROM content_windows
)"""

# Likes and shares per view per content, 15-minute windows every 5 minutes.
ENGAGEMENT_RATE_SQL = "WITH" + _INTERACTION_FIELDS + _ENGAGEMENT + """
SELECT entity_id, computed_at, engagement_rate FROM engagement"""

# Strict decoding of the content changelog.
_CHANGELOG = r"""
changelog_raw AS (
    SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS log_time, key, value FROM content_changelog
), changelog_obj AS (
    SELECT *, CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
                    AND json_type(try(decode(value))) = 'OBJECT'
                    AND len(json_keys(try(decode(value)))) = len(list_distinct(json_keys(try(decode(value)))))
                   THEN try(decode(value)) END AS obj
    FROM changelog_raw
), changelog AS (
    SELECT "partition", "offset", log_time, decode(key) AS content_key, value IS NULL AS is_delete,
           obj IS NOT NULL AS decodable,
           CASE WHEN json_type(obj, '$.content_id') = 'VARCHAR' THEN json_extract_string(obj, '$.content_id') END AS content_id,
           CASE WHEN json_type(obj, '$.category') = 'VARCHAR' THEN json_extract_string(obj, '$.category') END AS category,
           CASE WHEN json_type(obj, '$.creator_id') = 'VARCHAR' THEN json_extract_string(obj, '$.creator_id') END AS creator_id,
           CASE WHEN json_type(obj, '$.publish_timestamp') = 'VARCHAR' THEN json_extract_string(obj, '$.publish_timestamp') END AS publish_timestamp
    FROM changelog_obj
), published AS (
    SELECT content_id,
           arg_max(category, (publish_timestamp IS NULL, publish_timestamp, "offset", "partition")) FILTER (WHERE category IS NOT NULL) AS category,
           arg_max(creator_id, (publish_timestamp IS NULL, publish_timestamp, "offset", "partition")) FILTER (WHERE creator_id IS NOT NULL) AS creator_id,
           arg_max(publish_timestamp, (publish_timestamp IS NULL, publish_timestamp, "offset", "partition")) FILTER (WHERE publish_timestamp IS NOT NULL) AS publish_timestamp
    FROM changelog WHERE NOT is_delete AND decodable AND content_id IS NOT NULL GROUP BY content_id
), upsert_last AS (
    SELECT content_key, arg_max({'d': is_delete, 'category': category, 'creator_id': creator_id,
                                 'publish_timestamp': publish_timestamp, 'log_time': log_time, 'offset': "offset"}, "offset") AS r
    FROM changelog WHERE is_delete OR decodable GROUP BY content_key
), upserted AS (
    SELECT content_key AS content_id, r.category, r.creator_id, r.publish_timestamp, r.log_time, r."offset"
    FROM upsert_last WHERE NOT r.d
)"""

# Every distinct changelog record decoded.
DECODED_CHANGELOG_SQL = "WITH" + _CHANGELOG + "\nSELECT * FROM changelog"

# Latest metadata by publication time, column by column.
CONTENT_LATEST_PUBLISHED_SQL = "WITH" + _CHANGELOG + "\nSELECT * FROM published"

# Current metadata by log order, deletes applied.
CONTENT_UPSERT_SNAPSHOT_SQL = "WITH" + _CHANGELOG + "\nSELECT * FROM upserted"

# Hourly events per user and category of the latest published metadata.
_AFFINITY = r""", affinity AS (
    SELECT e.user_id AS entity_id, 'affinity_' || p.category AS feature_name,
           epoch_us(e.row_time) // 3600000000 AS h, count(*) AS affinity
    FROM events e JOIN published p ON e.content_id = p.content_id
    WHERE e.user_id IS NOT NULL AND e.user_id <> '' AND p.category IS NOT NULL GROUP BY ALL
)"""

CATEGORY_AFFINITY_SQL = "WITH" + _INTERACTION_FIELDS + "," + _CHANGELOG + _AFFINITY + """
SELECT entity_id, feature_name, strftime(make_timestamp((h + 1) * 3600000000 - 1000000), '%Y-%m-%dT%H:%M:%SZ') AS computed_at,
       affinity
FROM affinity"""

# Events joined to the latest published metadata of their content.
ENRICHED_EVENTS_SQL = "WITH" + _INTERACTION_FIELDS + "," + _CHANGELOG + """
SELECT e."partition", e."offset", e.user_id, e.content_id, e.row_time, p.category
FROM events e JOIN published p ON e.content_id = p.content_id"""

# Doubles printed the way the feature log prints them: the shortest decimal,
# plain from 0.001 up, below that as d.dE-n (ratios here are never negative
# and never reach 10^7, where the printed form would change again).
_JAVA_DOUBLE = r"""
CREATE OR REPLACE MACRO small_double_text(s) AS
    substr(ltrim(substr(s, 3), '0'), 1, 1) || '.'
    || CASE WHEN length(ltrim(substr(s, 3), '0')) > 1 THEN substr(ltrim(substr(s, 3), '0'), 2) ELSE '0' END
    || 'E-' || (length(substr(s, 3)) - length(ltrim(substr(s, 3), '0')) + 1)::VARCHAR;
CREATE OR REPLACE MACRO exp_double_text(s) AS
    CASE WHEN contains(split_part(s, 'e', 1), '.') THEN split_part(s, 'e', 1) ELSE split_part(s, 'e', 1) || '.0' END
    || 'E' || CAST(split_part(s, 'e', 2) AS INTEGER)::VARCHAR;
CREATE OR REPLACE MACRO java_double(x) AS
    CASE WHEN x IS NULL THEN NULL
         WHEN x = 0 THEN '0.0'
         WHEN abs(x) >= 0.001 THEN x::VARCHAR
         WHEN contains(x::VARCHAR, 'e') THEN exp_double_text(x::VARCHAR)
         ELSE small_double_text(x::VARCHAR) END;
"""

# All four features as feature records with text values.
ALL_FEATURES_SQL = _JAVA_DOUBLE + "WITH" + _INTERACTION_FIELDS + _USER_HOURS + _ENGAGEMENT + "," + _CHANGELOG + _AFFINITY + r"""
SELECT entity_id, 'click_rate' AS feature_name, computed_at, java_double(click_rate) AS feature_value FROM user_rates
UNION ALL SELECT entity_id, 'avg_dwell_time', computed_at, avg_dwell_time::VARCHAR FROM user_rates
UNION ALL SELECT entity_id, 'engagement_rate', computed_at, java_double(engagement_rate) FROM engagement
UNION ALL SELECT entity_id, feature_name, strftime(make_timestamp((h + 1) * 3600000000 - 1000000), '%Y-%m-%dT%H:%M:%SZ'),
                 affinity::VARCHAR FROM affinity"""

# Strict decoding of the feature log.
_FEATURE_LOG = r"""
feature_raw AS (
    SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS received_at, value FROM feature_log
), feature_obj AS (
    SELECT *, CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
                    AND json_type(try(decode(value))) = 'OBJECT'
                    AND len(json_keys(try(decode(value)))) = len(list_distinct(json_keys(try(decode(value)))))
                   THEN try(decode(value)) END AS obj
    FROM feature_raw
), feature_fields AS (
    SELECT "partition", "offset", received_at, value, obj,
           CASE WHEN json_type(obj, '$.entity_id') = 'VARCHAR' THEN json_extract_string(obj, '$.entity_id') END AS entity_id,
           CASE WHEN json_type(obj, '$.feature_name') = 'VARCHAR' THEN json_extract_string(obj, '$.feature_name') END AS feature_name,
           CASE WHEN json_type(obj, '$.feature_value') = 'VARCHAR' THEN json_extract_string(obj, '$.feature_value') END AS feature_value,
           CASE WHEN json_type(obj, '$.computed_at') = 'VARCHAR' THEN json_extract_string(obj, '$.computed_at') END AS computed_at
    FROM feature_obj
), feature_records AS (
    SELECT "partition", "offset", received_at, entity_id, feature_name, feature_value, computed_at
    FROM feature_fields WHERE obj IS NOT NULL AND COALESCE(entity_id, '') <> '' AND COALESCE(feature_name, '') <> ''
)"""

# Usable feature-log records.
DECODED_FEATURE_LOG_SQL = "WITH" + _FEATURE_LOG + "\nSELECT * FROM feature_records"

# Feature-log records readers skip, with the first reason.
REJECTED_FEATURE_RECORDS_SQL = "WITH" + _FEATURE_LOG + r"""
SELECT "partition", "offset", received_at,
       CASE WHEN obj IS NULL THEN 'bad_json' WHEN COALESCE(entity_id, '') = '' THEN 'no_entity' ELSE 'no_feature' END AS reason,
       value
FROM feature_fields WHERE NOT (obj IS NOT NULL AND COALESCE(entity_id, '') <> '' AND COALESCE(feature_name, '') <> '')"""

# Last write per (entity, feature, label) by arrival.
FEATURE_LOG_DEDUPE_SQL = "WITH" + _FEATURE_LOG + r"""
SELECT entity_id, feature_name, computed_at,
       arg_max_null(feature_value, (received_at, "partition", "offset")) AS feature_value, max(received_at) AS received_at
FROM feature_records WHERE computed_at IS NOT NULL AND computed_at <> '' GROUP BY ALL"""

# Latest value per (entity, feature) by arrival.
LATEST_FEATURE_STATE_SQL = "WITH" + _FEATURE_LOG + r"""
SELECT entity_id, feature_name,
       arg_max_null(feature_value, (received_at, "partition", "offset")) AS feature_value,
       arg_max_null(computed_at, (received_at, "partition", "offset")) AS computed_at,
       max(received_at) AS received_at
FROM feature_records GROUP BY ALL"""

# Records, rows, partitions and append-time range per log.
LOG_COUNTS_SQL = r"""
SELECT 'interaction_log' AS log, count(DISTINCT ("partition", "offset")) AS records, count(*) AS "rows",
       count(DISTINCT "partition") AS partitions, timezone('UTC', min("timestamp")) AS first_log_time, timezone('UTC', max("timestamp")) AS last_log_time
FROM interaction_log
UNION ALL
SELECT 'content_changelog', count(DISTINCT ("partition", "offset")), count(*), count(DISTINCT "partition"),
       timezone('UTC', min("timestamp")), timezone('UTC', max("timestamp")) FROM content_changelog
UNION ALL
SELECT 'feature_log', count(DISTINCT ("partition", "offset")), count(*), count(DISTINCT "partition"),
       timezone('UTC', min("timestamp")), timezone('UTC', max("timestamp")) FROM feature_log"""

# Event-time range widened to five-minute boundaries.
EVENT_TIME_BOUNDS_SQL = "WITH" + _INTERACTION_FIELDS + r"""
SELECT min(row_time) AS min_row_time, max(row_time) AS max_row_time,
       make_timestamp((epoch_us(min(row_time)) // 300000000) * 300000000) AS lo,
       make_timestamp(((epoch_us(max(row_time)) + 299999999) // 300000000) * 300000000) AS hi
FROM events"""

# Decoded events in the default half-open event-time range.
EVENTS_BETWEEN_SQL = "WITH" + _INTERACTION_FIELDS + r"""
SELECT * FROM events
WHERE row_time >= TIMESTAMP '2024-05-07 00:00:00' AND row_time < TIMESTAMP '2024-05-08 00:00:00'"""

# Greatest whole-second event time in epoch milliseconds (0 when none).
LATEST_EVENT_TIME_SQL = "WITH" + _INTERACTION_FIELDS + r"""
SELECT COALESCE(max(epoch_ms(try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S'))), 0)::BIGINT AS latest_event_ts
FROM interaction_fields
WHERE obj IS NOT NULL AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
  AND try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL"""

# Polls of the operator metrics with summed drops and the greatest watermark.
_POLLS = r"""
samples AS (
    SELECT DISTINCT job_id, vertex_id, subtask, metric, timezone('UTC', sampled_at) AS sampled_at, value
    FROM operator_metrics
), polls AS (
    SELECT job_id, sampled_at,
           sum(TRY_CAST(trim(value) AS DOUBLE)) FILTER (WHERE metric = 'numLateRecordsDropped') AS dropped,
           max(TRY_CAST(trim(value) AS DOUBLE)) FILTER (WHERE metric = 'currentInputWatermark') AS max_watermark
    FROM samples GROUP BY ALL
)"""

# Events reported dropped as late at each job's latest poll.
LATE_DROP_TOTAL_SQL = "WITH" + _POLLS + r"""
SELECT job_id, max(sampled_at) AS last_sampled_at,
       COALESCE(floor(arg_max_null(dropped, sampled_at)), 0)::BIGINT AS late_events_dropped
FROM polls GROUP BY job_id"""

# Latest positive watermark per job.
CURRENT_WATERMARK_SQL = "WITH" + _POLLS + r"""
SELECT job_id, arg_max(max_watermark, sampled_at) FILTER (WHERE max_watermark > 0)::BIGINT AS watermark,
       max(sampled_at) FILTER (WHERE max_watermark > 0) AS watermark_sampled_at
FROM polls GROUP BY job_id"""

# Per-event watermark and drop classification in arrival order.
_LATE = r""", wm AS (
    SELECT *, max(row_time) OVER (ORDER BY log_time, "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS watermark
    FROM events
), ends AS (
    SELECT *, make_timestamp((epoch_us(row_time) // 3600000000 + 1) * 3600000000) AS hour_end,
           (epoch_us(row_time) // 300000000) * 300000000 AS s0
    FROM wm
), classified AS (
    SELECT "partition", "offset", row_time, watermark,
           COALESCE(row_time < watermark, false) AS behind,
           COALESCE(hour_end <= watermark, false) AS dropped_hourly,
           (CASE WHEN watermark IS NULL THEN 0 ELSE
              (make_timestamp(s0 + 900000000) <= watermark)::INT
              + (make_timestamp(s0 + 600000000) <= watermark)::INT
              + (make_timestamp(s0 + 300000000) <= watermark)::INT END)::INTEGER AS dropped_sliding
    FROM ends
)"""

LATE_EVENTS_SQL = "WITH" + _INTERACTION_FIELDS + _LATE + "\nSELECT * FROM classified"

# Content metadata absent from the upsert snapshot, per content id.
UNMATCHED_CONTENT_EVENTS_SQL = "WITH" + _INTERACTION_FIELDS + "," + _CHANGELOG + r"""
SELECT e.content_id, count(*) AS events, min(e.row_time) AS first_row_time, max(e.row_time) AS last_row_time
FROM events e WHERE e.content_id IS NULL OR e.content_id NOT IN (SELECT content_id FROM upserted)
GROUP BY e.content_id"""

# Exact late-event counts.
LATE_DROP_COUNTS_SQL = "WITH" + _INTERACTION_FIELDS + _LATE + r"""
SELECT count(*) AS events, count(*) FILTER (WHERE behind) AS behind,
       count(*) FILTER (WHERE dropped_hourly) AS dropped_hourly,
       count(*) FILTER (WHERE dropped_sliding > 0) AS dropped_sliding_events,
       COALESCE(sum(dropped_sliding), 0)::BIGINT AS dropped_sliding_windows
FROM classified"""

# Greatest whole-second event time, as a reusable block.
_LATEST_EVENT = r""", event_ms AS (
    SELECT log_time, epoch_ms(try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS ms
    FROM interaction_fields
    WHERE obj IS NOT NULL AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
      AND try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
), latest AS (
    SELECT COALESCE(max(ms), 0)::BIGINT AS latest_event_ts FROM event_ms
), watermarks AS (
    SELECT job_id, arg_max(max_watermark, sampled_at) FILTER (WHERE max_watermark > 0)::BIGINT AS watermark
    FROM polls GROUP BY job_id
)"""

# Watermark lag per job against the latest event time.
WATERMARK_LAG_SQL = "WITH" + _POLLS + "," + _INTERACTION_FIELDS + _LATEST_EVENT + r"""
SELECT w.job_id, l.latest_event_ts, w.watermark,
       CASE WHEN w.watermark IS NULL OR l.latest_event_ts = 0 THEN 0.0
            ELSE greatest(0.0, (l.latest_event_ts - w.watermark) / 1000.0) END AS watermark_lag
FROM watermarks w, latest l"""

# Watermark lag at every poll from the events arrived by then.
WATERMARK_LAG_HISTORY_SQL = "WITH" + _POLLS + "," + _INTERACTION_FIELDS + _LATEST_EVENT + r""", per_time AS (
    SELECT log_time, max(ms) AS ms FROM event_ms GROUP BY log_time
), running AS (
    SELECT log_time, max(ms) OVER (ORDER BY log_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
    FROM per_time
), history AS (
    SELECT p.job_id, p.sampled_at,
           CASE WHEN p.max_watermark > 0 THEN p.max_watermark::BIGINT END AS watermark,
           COALESCE(r.seen, 0)::BIGINT AS latest_event_ts
    FROM polls p ASOF LEFT JOIN running r ON p.sampled_at >= r.log_time
)
SELECT job_id, sampled_at, watermark, latest_event_ts,
       CASE WHEN watermark IS NULL OR latest_event_ts = 0 THEN 0.0
            ELSE greatest(0.0, (latest_event_ts - watermark) / 1000.0) END AS watermark_lag
FROM history"""

# Latest state per (entity, feature), as a reusable block, plus "now".
_STATE = r""", state AS (
    SELECT entity_id, feature_name,
           arg_max_null(feature_value, (received_at, "partition", "offset")) AS feature_value,
           arg_max_null(computed_at, (received_at, "partition", "offset")) AS computed_at,
           max(received_at) AS received_at
    FROM feature_records GROUP BY ALL
), now AS (
    SELECT timezone('UTC', max("timestamp")) AS now FROM feature_log
)"""

# Age of every latest value at the last feature-log receipt.
ROW_FRESHNESS_SQL = "WITH" + _FEATURE_LOG + _STATE + r"""
SELECT s.*, (epoch_us(n.now) - epoch_us(s.received_at)) / 1000000.0 AS age_seconds FROM state s, now n"""

# Newest receipt of click rate and engagement rate, with its age.
FEATURE_FRESHNESS_SQL = "WITH" + _FEATURE_LOG + _STATE + r""", names AS (
    SELECT * FROM (VALUES ('click_rate'), ('engagement_rate')) v(feature_name)
), newest AS (
    SELECT feature_name, max(received_at) AS last_received_at FROM state GROUP BY feature_name
)
SELECT n.feature_name, w.last_received_at, (epoch_us(x.now) - epoch_us(w.last_received_at)) / 1000000.0 AS age_seconds
FROM names n LEFT JOIN newest w USING (feature_name), now x"""

# Lookup requests answered from the latest state.
ENTITY_LOOKUP_SQL = "WITH" + _FEATURE_LOG + _STATE + r""", requests AS (
    SELECT DISTINCT request_id, timezone('UTC', requested_at) AS requested_at, entity_id FROM lookup_requests
)
SELECT r.request_id, r.entity_id, s.feature_name, s.feature_value, s.computed_at,
       (epoch_us(n.now) - epoch_us(s.received_at)) / 1000000.0 AS age_seconds
FROM requests r JOIN state s ON r.entity_id = s.entity_id, now n"""

# Lookup requests answered as of their own time.
ENTITY_LOOKUP_AS_OF_SQL = "WITH" + _FEATURE_LOG + r""", requests AS (
    SELECT DISTINCT request_id, timezone('UTC', requested_at) AS requested_at, entity_id FROM lookup_requests
), candidates AS (
    SELECT r.request_id, r.requested_at, r.entity_id, f.feature_name,
           arg_max_null({'v': f.feature_value, 'c': f.computed_at, 't': f.received_at},
                        (f.received_at, f."partition", f."offset")) AS last
    FROM requests r JOIN feature_records f ON r.entity_id = f.entity_id AND f.received_at <= r.requested_at
    GROUP BY ALL
)
SELECT request_id, entity_id, feature_name, last.v AS feature_value, last.c AS computed_at,
       (epoch_us(requested_at) - epoch_us(last.t)) / 1000000.0 AS age_seconds
FROM candidates"""

# Requests that find nothing, and whether a normalised id would.
LOOKUP_MISSES_SQL = "WITH" + _FEATURE_LOG + _STATE + r""", requests AS (
    SELECT DISTINCT request_id, timezone('UTC', requested_at) AS requested_at, entity_id FROM lookup_requests
), ids AS (
    SELECT DISTINCT entity_id, lower(regexp_replace(entity_id, '^\s+|\s+$', '', 'g')) AS norm FROM state
)
SELECT r.request_id, r.requested_at, r.entity_id,
       CASE WHEN r.entity_id IS NULL OR r.entity_id = '' THEN 'null_or_empty' ELSE 'unknown' END AS reason,
       COALESCE(r.entity_id IS NOT NULL AND r.entity_id <> ''
                AND lower(regexp_replace(r.entity_id, '^\s+|\s+$', '', 'g')) IN (SELECT norm FROM ids), false)
           AS normalized_hit
FROM requests r WHERE r.entity_id IS NULL OR r.entity_id NOT IN (SELECT entity_id FROM ids)"""

# Windows written more than once with different values.
FEATURE_VALUE_CONFLICTS_SQL = "WITH" + _FEATURE_LOG + r"""
SELECT entity_id, feature_name, computed_at, count(*) AS records,
       (count(DISTINCT feature_value) + max((feature_value IS NULL)::INT))::BIGINT AS distinct_values,
       arg_min_null(feature_value, (received_at, "partition", "offset")) AS first_value,
       arg_max_null(feature_value, (received_at, "partition", "offset")) AS last_value
FROM feature_records WHERE computed_at IS NOT NULL AND computed_at <> ''
GROUP BY ALL
HAVING count(DISTINCT feature_value) + max((feature_value IS NULL)::INT) >= 2"""

# Serving keys whose latest value is for an older window than one received.
LATEST_STATE_REGRESSIONS_SQL = "WITH" + _FEATURE_LOG + _STATE + r""", newest AS (
    SELECT entity_id, feature_name, max(computed_at) AS newest_computed_at FROM feature_records
    WHERE computed_at IS NOT NULL GROUP BY ALL
), first_seen AS (
    SELECT f.entity_id, f.feature_name, min(f.received_at) AS newest_received_at
    FROM feature_records f JOIN newest n ON f.entity_id = n.entity_id AND f.feature_name = n.feature_name
                                        AND f.computed_at = n.newest_computed_at
    GROUP BY ALL
)
SELECT s.entity_id, s.feature_name, s.computed_at AS state_computed_at, n.newest_computed_at, f.newest_received_at
FROM state s JOIN newest n USING (entity_id, feature_name) JOIN first_seen f USING (entity_id, feature_name)
WHERE s.computed_at IS NULL OR s.computed_at < n.newest_computed_at"""

# The last record per (partition, key) of the feature log.
COMPACTED_FEATURE_LOG_SQL = r"""
SELECT "partition", key, max("offset") AS "offset",
       timezone('UTC', arg_max("timestamp", "offset")) AS "timestamp", arg_max_null(value, "offset") AS value
FROM (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM feature_log WHERE key IS NOT NULL)
GROUP BY "partition", key"""

# Interaction records appended more than once at different offsets.
REPEATED_INTERACTION_RECORDS_SQL = r"""
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS copies
FROM interaction_log WHERE value IS NOT NULL
GROUP BY "partition", key, value HAVING count(DISTINCT "offset") >= 2"""

# How far each partition's event time trails the furthest one.
PARTITION_EVENT_TIME_LAG_SQL = "WITH" + _INTERACTION_FIELDS + r""", per AS (
    SELECT "partition", count(*) AS events, max(row_time) AS max_row_time FROM events GROUP BY "partition"
)
SELECT "partition", events, max_row_time,
       (epoch_us((SELECT max(max_row_time) FROM per)) - epoch_us(max_row_time)) / 1000000.0 AS lag_seconds
FROM per"""

# Contents whose category differs between the two snapshots.
METADATA_SNAPSHOT_DIFF_SQL = "WITH" + _CHANGELOG + r"""
SELECT COALESCE(u.content_id, p.content_id) AS content_id, u.category AS upsert_category,
       p.category AS published_category, u.content_id IS NOT NULL AS in_upsert, p.content_id IS NOT NULL AS in_published
FROM upserted u FULL OUTER JOIN published p ON u.content_id = p.content_id
WHERE u.content_id IS NULL OR p.content_id IS NULL OR u.category IS DISTINCT FROM p.category"""

# Validity intervals of content metadata records.
_VERSIONS = r""", versions AS (
    SELECT content_key AS content_id, "offset", category, creator_id, log_time AS valid_from,
           lead(log_time) OVER (PARTITION BY content_key ORDER BY "offset") AS valid_to, is_delete
    FROM changelog WHERE is_delete OR decodable
)"""

CONTENT_VERSIONS_SQL = "WITH" + _CHANGELOG + _VERSIONS + r"""
SELECT content_id, "offset", category, creator_id, valid_from, valid_to FROM versions WHERE NOT is_delete"""

_ENRICH_AS_OF = r""", enriched_as_of AS (
    SELECT e."partition", e."offset", e.user_id, e.content_id, e.row_time, v.category, v."offset" AS version_offset
    FROM events e JOIN versions v ON e.content_id = v.content_id AND NOT v.is_delete
         AND v.valid_from <= e.row_time AND (v.valid_to IS NULL OR e.row_time < v.valid_to)
)"""

# Events joined to the metadata version in force at their event time.
ENRICH_AS_OF_SQL = "WITH" + _INTERACTION_FIELDS + "," + _CHANGELOG + _VERSIONS + _ENRICH_AS_OF + r"""
SELECT * FROM enriched_as_of"""

# Hourly affinity with the category in force at each event's time.
CATEGORY_AFFINITY_AS_OF_SQL = "WITH" + _INTERACTION_FIELDS + "," + _CHANGELOG + _VERSIONS + _ENRICH_AS_OF + r"""
SELECT user_id AS entity_id, 'affinity_' || category AS feature_name,
       strftime(make_timestamp((epoch_us(row_time) // 3600000000 + 1) * 3600000000 - 1000000), '%Y-%m-%dT%H:%M:%SZ')
           AS computed_at,
       count(*) AS affinity
FROM enriched_as_of WHERE user_id IS NOT NULL AND user_id <> '' AND category IS NOT NULL
GROUP BY ALL"""

# The skew audit: streamed windows (last write wins) against the batch features.
_AUDIT = r""", batch AS (
    SELECT entity_id, 'click_rate' AS feature_name, computed_at, java_double(click_rate) AS feature_value FROM user_rates
    UNION ALL SELECT entity_id, 'avg_dwell_time', computed_at, avg_dwell_time::VARCHAR FROM user_rates
    UNION ALL SELECT entity_id, 'engagement_rate', computed_at, java_double(engagement_rate) FROM engagement
        WHERE s >= (SELECT (epoch_us(min(row_time)) // 300000000) * 300000000 FROM events)
    UNION ALL SELECT entity_id, feature_name, strftime(make_timestamp((h + 1) * 3600000000 - 1000000), '%Y-%m-%dT%H:%M:%SZ'),
                     affinity::VARCHAR FROM affinity
), stream AS (
    SELECT entity_id, feature_name, computed_at,
           arg_max_null(feature_value, (received_at, "partition", "offset")) AS feature_value
    FROM feature_records WHERE computed_at IS NOT NULL AND computed_at <> '' GROUP BY ALL
), compared AS (
    SELECT s.entity_id, s.feature_name, s.computed_at,
           CASE WHEN b.entity_id IS NOT NULL THEN COALESCE(b.feature_value, 'None') END AS batch_value,
           COALESCE(s.feature_value, 'None') AS stream_value, b.entity_id IS NOT NULL AS has_batch
    FROM stream s LEFT JOIN batch b USING (entity_id, feature_name, computed_at)
), numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(stream_value, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*')
                THEN TRY_CAST(trim(regexp_replace(stream_value, '^\s+|\s+$', '', 'g')) AS DOUBLE) END AS sn,
           CASE WHEN regexp_full_match(batch_value, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*')
                THEN TRY_CAST(trim(regexp_replace(batch_value, '^\s+|\s+$', '', 'g')) AS DOUBLE) END AS bn
    FROM compared
), audit AS (
    SELECT entity_id, feature_name, computed_at, batch_value, stream_value,
           CASE WHEN NOT has_batch THEN 'PENDING'
                WHEN sn IS NOT NULL AND bn IS NOT NULL THEN
                     CASE WHEN NOT isnan(sn) AND NOT isnan(bn) AND abs(bn - sn) < 1e-5 THEN 'YES' ELSE 'NO' END
                WHEN batch_value = stream_value THEN 'YES' ELSE 'NO' END AS status
    FROM numbers
)"""

_AUDIT_INPUTS = (_JAVA_DOUBLE + "WITH" + _INTERACTION_FIELDS + _USER_HOURS + _ENGAGEMENT + "," + _CHANGELOG
                 + _AFFINITY + "," + _FEATURE_LOG + _AUDIT)

SKEW_AUDIT_SQL = _AUDIT_INPUTS + "\nSELECT * FROM audit"

SKEW_SUMMARY_SQL = _AUDIT_INPUTS + r"""
SELECT count(*) FILTER (WHERE status = 'YES') AS matches, count(*) FILTER (WHERE status = 'NO') AS mismatches,
       count(*) FILTER (WHERE status = 'PENDING') AS pending, count(*) AS stream_keys FROM audit"""

SKEW_BY_FEATURE_SQL = _AUDIT_INPUTS + r"""
SELECT feature_name, count(*) AS stream_keys, count(*) FILTER (WHERE status = 'YES') AS matches,
       count(*) FILTER (WHERE status = 'NO') AS mismatches, count(*) FILTER (WHERE status = 'PENDING') AS pending,
       CASE WHEN count(*) FILTER (WHERE status IN ('YES', 'NO')) > 0
            THEN count(*) FILTER (WHERE status = 'NO') / count(*) FILTER (WHERE status IN ('YES', 'NO')) END
           AS mismatch_share
FROM audit GROUP BY feature_name"""

MISSING_STREAM_FEATURES_SQL = _AUDIT_INPUTS + r"""
SELECT b.entity_id, b.feature_name, b.computed_at, b.feature_value AS batch_value
FROM batch b ANTI JOIN stream s USING (entity_id, feature_name, computed_at)"""

# Exact late-event counts per log partition.
LATE_DROPS_BY_PARTITION_SQL = "WITH" + _INTERACTION_FIELDS + _LATE + r"""
SELECT "partition", count(*) AS events, count(*) FILTER (WHERE behind) AS behind,
       count(*) FILTER (WHERE dropped_hourly) AS dropped_hourly,
       count(*) FILTER (WHERE dropped_sliding > 0) AS dropped_sliding_events
FROM classified GROUP BY 1"""

# The 20 users and 20 content items with the most events.
HOT_ENTITIES_SQL = "WITH" + _INTERACTION_FIELDS + r""", ranked AS (
    SELECT 'user' AS entity_kind, user_id AS entity_id, count(*) AS events FROM events
    WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY user_id ORDER BY events DESC, entity_id LIMIT 20
), ranked_content AS (
    SELECT 'content' AS entity_kind, content_id AS entity_id, count(*) AS events FROM events
    WHERE content_id IS NOT NULL AND content_id <> '' GROUP BY content_id ORDER BY events DESC, entity_id LIMIT 20
)
SELECT entity_kind, entity_id, events, events / (SELECT count(*) FROM events) AS share
FROM (SELECT * FROM ranked UNION ALL SELECT * FROM ranked_content)"""

# The monitoring view per job: drops, watermark, lag and feature ages.
HEALTH_MONITOR_SQL = "WITH" + _POLLS + "," + _INTERACTION_FIELDS + _LATEST_EVENT + "," + _FEATURE_LOG + _STATE + r""",
drops AS (
    SELECT job_id, COALESCE(floor(arg_max_null(dropped, sampled_at)), 0)::BIGINT AS late_events_dropped
    FROM polls GROUP BY job_id
), ages AS (
    SELECT max(received_at) FILTER (WHERE feature_name = 'click_rate') AS click_at,
           max(received_at) FILTER (WHERE feature_name = 'engagement_rate') AS engagement_at
    FROM state
)
SELECT d.job_id, d.late_events_dropped, w.watermark, l.latest_event_ts,
       CASE WHEN w.watermark IS NULL OR l.latest_event_ts = 0 THEN 0.0
            ELSE greatest(0.0, (l.latest_event_ts - w.watermark) / 1000.0) END AS watermark_lag,
       (epoch_us(n.now) - epoch_us(a.click_at)) / 1000000.0 AS click_rate_age_seconds,
       (epoch_us(n.now) - epoch_us(a.engagement_at)) / 1000000.0 AS engagement_rate_age_seconds
FROM drops d JOIN watermarks w USING (job_id), latest l, ages a, now n"""

# Every closed window computed twice: from all events and from the events that
# arrived before the window closed (categories from the log-order snapshot).
_KEPT_FULL = r""", closing AS (
    SELECT epoch_us(max(row_time)) - 30000000 AS closed_by FROM events
), marked AS (
    SELECT *, epoch_us(watermark) AS wm_us FROM wm
), user_windows AS (
    SELECT user_id AS entity_id, (epoch_us(row_time) // 3600000000 + 1) * 3600000000 AS end_us,
           count(*) AS events, count(*) FILTER (WHERE event_type = 'click') AS clicks,
           count(dwell_time_ms) AS dwell_n, COALESCE(sum(dwell_time_ms), 0) AS dwell_sum,
           count(*) FILTER (WHERE k) AS k_events, count(*) FILTER (WHERE k AND event_type = 'click') AS k_clicks,
           count(dwell_time_ms) FILTER (WHERE k) AS k_dwell_n, COALESCE(sum(dwell_time_ms) FILTER (WHERE k), 0) AS k_dwell_sum
    FROM (SELECT *, wm_us IS NULL OR (epoch_us(row_time) // 3600000000 + 1) * 3600000000 > wm_us AS k FROM marked)
    WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY ALL
), content_windows_k AS (
    SELECT content_id AS entity_id, s + 900000000 AS end_us,
           count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
           count(*) FILTER (WHERE event_type IN ('like', 'share')) AS engaged,
           count(*) FILTER (WHERE k) AS k_events, count(*) FILTER (WHERE k AND event_type = 'view') AS k_views,
           count(*) FILTER (WHERE k AND event_type IN ('like', 'share')) AS k_engaged
    FROM (SELECT *, (epoch_us(row_time) // 300000000 - r.i) * 300000000 AS s,
                 wm_us IS NULL OR (epoch_us(row_time) // 300000000 - r.i) * 300000000 + 900000000 > wm_us AS k
          FROM marked, range(3) AS r(i))
    WHERE content_id IS NOT NULL AND content_id <> '' GROUP BY ALL
), affinity_windows AS (
    SELECT m.user_id AS entity_id, 'affinity_' || u.category AS feature_name,
           (epoch_us(m.row_time) // 3600000000 + 1) * 3600000000 AS end_us,
           count(*) AS events,
           count(*) FILTER (WHERE m.wm_us IS NULL OR (epoch_us(m.row_time) // 3600000000 + 1) * 3600000000 > m.wm_us)
               AS k_events
    FROM marked m JOIN upserted u ON m.content_id = u.content_id
    WHERE m.user_id IS NOT NULL AND m.user_id <> '' AND u.category IS NOT NULL GROUP BY ALL
), kept_full AS (
    SELECT entity_id, 'click_rate' AS feature_name, end_us, k_events,
           CASE WHEN k_events > 0 THEN java_double(k_clicks / k_events) END AS kept_value,
           java_double(clicks / events) AS full_value, events - k_events AS lost_events FROM user_windows
    UNION ALL
    SELECT entity_id, 'avg_dwell_time', end_us, k_events,
           CASE WHEN k_dwell_n > 0 THEN (sign(k_dwell_sum) * (abs(k_dwell_sum) // k_dwell_n))::BIGINT::VARCHAR END,
           CASE WHEN dwell_n > 0 THEN (sign(dwell_sum) * (abs(dwell_sum) // dwell_n))::BIGINT::VARCHAR END,
           events - k_events FROM user_windows
    UNION ALL
    SELECT entity_id, 'engagement_rate', end_us, k_events,
           CASE WHEN k_events > 0 THEN java_double(CASE WHEN k_views = 0 THEN 0.0 ELSE k_engaged / k_views END) END,
           java_double(CASE WHEN views = 0 THEN 0.0 ELSE engaged / views END), events - k_events
    FROM content_windows_k
    UNION ALL
    SELECT entity_id, feature_name, end_us, k_events, CASE WHEN k_events > 0 THEN k_events::VARCHAR END,
           events::VARCHAR, events - k_events FROM affinity_windows
), closed AS (
    SELECT entity_id, feature_name,
           strftime(make_timestamp(end_us - 1000000), '%Y-%m-%dT%H:%M:%SZ') AS computed_at,
           k_events, kept_value, full_value, lost_events
    FROM kept_full, closing WHERE end_us <= closed_by
)"""

_KEPT_FULL_INPUTS = (_JAVA_DOUBLE + "WITH" + _INTERACTION_FIELDS + "," + _CHANGELOG + _LATE + _KEPT_FULL)

# Feature records a record-at-a-time stream emits, late events left out.
FEATURES_AFTER_LATE_DROPS_SQL = _KEPT_FULL_INPUTS + r"""
SELECT entity_id, feature_name, computed_at, kept_value AS feature_value FROM closed WHERE k_events > 0"""

# Closed windows that lost at least one event to lateness.
LATE_DROP_SKEW_SQL = _KEPT_FULL_INPUTS + r"""
SELECT entity_id, feature_name, computed_at, kept_value, full_value, lost_events::BIGINT AS lost_events
FROM closed WHERE lost_events > 0"""

# All feature records as keyed messages: key entity:feature, value a JSON object.
ENCODED_FEATURE_RECORDS_SQL = ALL_FEATURES_SQL.replace(
    "\nSELECT entity_id, 'click_rate' AS feature_name,",
    ", records AS (\nSELECT entity_id, 'click_rate' AS feature_name,", 1) + r"""
)
SELECT encode(entity_id || ':' || feature_name) AS key,
       encode(json_object('entity_id', entity_id, 'feature_name', feature_name,
                          'feature_value', feature_value, 'computed_at', computed_at)::VARCHAR) AS value
FROM records"""

# The latest published metadata as keyed changelog messages.
PUBLISHED_CONTENT_RECORDS_SQL = "WITH" + _CHANGELOG + r"""
SELECT encode(content_id) AS key,
       encode(json_object('content_id', content_id, 'category', category, 'creator_id', creator_id,
                          'publish_timestamp', publish_timestamp)::VARCHAR) AS value
FROM published"""

# What the streaming feature job writes with the whole input present: every
# closed window with the value of all its events, keyed entity:feature.
_STREAM_RECORDS = r"""
SELECT entity_id || ':' || feature_name AS key, entity_id, feature_name, full_value AS feature_value, computed_at
FROM closed"""

STREAM_FEATURE_JOB_SQL = _KEPT_FULL_INPUTS + _STREAM_RECORDS
STREAM_USER_FEATURES_SQL = _KEPT_FULL_INPUTS + _STREAM_RECORDS + \
    "\nWHERE feature_name IN ('click_rate', 'avg_dwell_time')"
STREAM_ENGAGEMENT_RATE_SQL = _KEPT_FULL_INPUTS + _STREAM_RECORDS + "\nWHERE feature_name = 'engagement_rate'"
STREAM_CATEGORY_AFFINITY_SQL = _KEPT_FULL_INPUTS + _STREAM_RECORDS + "\nWHERE feature_name LIKE 'affinity\\_%' ESCAPE '\\'"

# Delay from window close to receipt per feature name, with percentiles taken
# as values of the data (the lower value at the quantile's rank). These are
# exact; the query's approximate percentiles equal them while a feature has
# fewer records than the approximation's accuracy, and stay within its rank
# error beyond that.
EMISSION_DELAY_BY_FEATURE_SQL = "WITH" + _FEATURE_LOG + r""", delays AS (
    SELECT feature_name,
           (epoch_us(received_at) - epoch_us(try_strptime(computed_at, '%Y-%m-%dT%H:%M:%SZ')) - 1000000) / 1000000.0 AS delay
    FROM feature_records
    WHERE regexp_full_match(computed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
      AND try_strptime(computed_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
)
SELECT feature_name, count(*) AS records, min(delay) AS min_delay, max(delay) AS max_delay,
       quantile_disc(delay, 0.5) AS p50_delay, quantile_disc(delay, 0.95) AS p95_delay
FROM delays GROUP BY feature_name"""
