"""Reference SQL (DuckDB dialect) for the counting and detection queries.

Each statement reads the tables registered as views under their own names and
states, independently of the Spark plans, what the query returns.  Lines are
counted from the payload's bytes: newline bytes after trailing newlines are
trimmed, plus one, with an empty payload counting one line.  The trailing hour
is a RANGE window frame over the non-empty minutes.
"""

LINES_PER_RECORD = """
records AS (
  SELECT seq_no, shard, arrival_time, payload,
         regexp_replace(hex(payload), '(0A)+$', '') AS trimmed_hex
  FROM shard_records
),
record_counts AS (
  SELECT seq_no, shard, arrival_time,
         make_timestamp(epoch_us(arrival_time) - epoch_us(arrival_time) % 60000000) AS tick_start,
         CASE WHEN octet_length(payload) = 0 THEN 1
              WHEN trimmed_hex = '' THEN 0
              ELSE len(list_filter(regexp_extract_all(trimmed_hex, '..'), lambda x: x = '0A')) + 1
         END AS n_lines
  FROM records
),
per_tick AS (
  SELECT tick_start, sum(n_lines) AS s FROM record_counts GROUP BY tick_start HAVING sum(n_lines) > 0
),
hourly AS (
  SELECT tick_start, s,
         sum(s) OVER (ORDER BY tick_start
                      RANGE BETWEEN INTERVAL 59 MINUTE PRECEDING AND CURRENT ROW) AS l
  FROM per_tick
)
"""

LINE_COUNTS_PER_MINUTE_SQL = "WITH " + LINES_PER_RECORD + """
SELECT tick_start, s::BIGINT AS sta_count, l::BIGINT AS lta_count
FROM hourly WHERE s > 0
"""

STA_LTA_SCORE_PER_MINUTE_SQL = "WITH " + LINES_PER_RECORD + """
SELECT tick_start, s::BIGINT AS sta_count, l::BIGINT AS lta_count,
       s::DOUBLE / (4.0 * l::DOUBLE / 60.0 + 10.0) AS score
FROM hourly WHERE s > 0
"""

LITERAL_SCORE_PER_MINUTE_SQL = "WITH " + LINES_PER_RECORD + """
SELECT tick_start, s::BIGINT AS sta_count, l::BIGINT AS lta_count,
       (4.0 * (s::DOUBLE / 60.0) + 10.0) / l::DOUBLE AS score
FROM hourly WHERE s > 0
"""

BURST_MINUTES_SQL = "SELECT * FROM (" + STA_LTA_SCORE_PER_MINUTE_SQL + ") WHERE score > 1"

LITERAL_FORMULA_FLAGGED_MINUTES_SQL = "SELECT * FROM (" + LITERAL_SCORE_PER_MINUTE_SQL + ") WHERE score > 1"

RUNNING_DETECTION_TOTAL_SQL = """
SELECT tick_start, count(*) OVER (ORDER BY tick_start)::BIGINT AS detections_so_far
FROM (""" + BURST_MINUTES_SQL + ")"

DENSE_MINUTE_COUNTS_SQL = "WITH " + LINES_PER_RECORD + """,
grid AS (
  SELECT unnest(generate_series(min(tick_start), max(tick_start), INTERVAL 1 MINUTE)) AS tick_start
  FROM per_tick
),
dense AS (
  SELECT g.tick_start, coalesce(p.s, 0) AS s,
         sum(coalesce(p.s, 0)) OVER (ORDER BY g.tick_start
                                     ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS l
  FROM grid g LEFT JOIN per_tick p USING (tick_start)
)
SELECT tick_start, s::BIGINT AS sta_count, l::BIGINT AS lta_count,
       CASE WHEN l = 0 THEN NULL ELSE (4.0 * (s::DOUBLE / 60.0) + 10.0) / l::DOUBLE END AS score_as_written,
       s::DOUBLE / (4.0 * l::DOUBLE / 60.0 + 10.0) AS score
FROM dense
"""

LONG_SCORE_OPERANDS_SQL = "WITH " + LINES_PER_RECORD + """
SELECT tick_start, 'sta_term' AS series, 4.0 * (s::DOUBLE / 60.0) + 10.0 AS value,
       (4.0 * (s::DOUBLE / 60.0) + 10.0) * (4.0 * (s::DOUBLE / 60.0) + 10.0) AS value_squared
FROM hourly WHERE s > 0
UNION ALL
SELECT tick_start, 'lta_count', l::DOUBLE, l::DOUBLE * l::DOUBLE FROM hourly WHERE s > 0
"""

SLIDING_SHORT_WINDOW_MEMBERSHIP_SQL = "WITH " + LINES_PER_RECORD + """,
line_rows AS (
  SELECT seq_no, tick_start, unnest(range(n_lines)) AS line_no FROM record_counts
)
SELECT tick_start + to_minutes(k) AS tick_start, seq_no, line_no::INTEGER AS line_no
FROM line_rows, (SELECT unnest(range(3)) AS k)
"""

START_POSITION_BURST_MINUTES_SQL = BURST_MINUTES_SQL.replace(
    "FROM shard_records",
    "FROM shard_records WHERE arrival_time >= TIMESTAMPTZ '2026-03-05 00:00:00+00'",
)
