"""Reference SQL (DuckDB dialect) stating what the streaming jobs return once the streams end.

Over the whole feeds the streams must agree with these batch statements: first deliveries
chosen with a window, matching run round by round, and the daily counts taken in one
grouped pass. Tables are read by name: device_catalog, feed_3g, feed_4g.
"""

from trafficlens.plans.reference_sql import (
    CATALOG_CTES,
    FEATURE_LIST,
    MATCH_CTES,
    SPLIT_CTES,
    TOKEN_CTES,
    _SHAPE,
    nb_model_ctes,
    nb_score_ctes,
)

# First delivery of every record, and the kept (valid, shaped) sessions.
STREAM_SESSION_CTES = f"""
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product, xdr_id ORDER BY load_ts) AS rn
                 FROM (SELECT *, '3G' AS product FROM feed_3g UNION ALL SELECT *, '4G' FROM feed_4g))
  WHERE rn = 1),
sess AS (
  SELECT product, xdr_id, call_start_ts, load_ts, call_start_dt, imsi, imei,
         substring(imei, 1, 8) AS imei_8, substring(imei, 1, 7) AS imei_7, substring(imei, 1, 6) AS imei_6,
         {_SHAPE}
  FROM first WHERE imsi IS NOT NULL AND imsi <> '' AND imei IS NOT NULL AND imei <> '')"""

STREAM_SETUP_CTES = "WITH" + CATALOG_CTES + "," + STREAM_SESSION_CTES + "," + MATCH_CTES

STREAM_INGEST_SESSIONS_SQL = ("WITH" + STREAM_SESSION_CTES + " SELECT product, xdr_id, call_start_ts, load_ts, "
                              f"imsi, imei, imei_8, imei_7, imei_6, {FEATURE_LIST} FROM sess")

STREAM_MATCH_SESSIONS_SQL = STREAM_SETUP_CTES + (
    f" SELECT product, xdr_id, call_start_ts, imsi, imei, {FEATURE_LIST}, imeitac, m2m_or_human, imei_match"
    " FROM matched")

STREAM_NB_MODEL_SQL = STREAM_SETUP_CTES + "," + SPLIT_CTES + "," + nb_model_ctes() + """
SELECT token, category, prob, prior, ln(1 - prob) AS log_absent FROM model"""

# Rescoring: the fixed model is trained on the batch set-up's matched rows; the held-out
# documents are the clean tokens of the stream's matched rows (first deliveries only).
STREAM_SCORE_SUBSCRIBERS_SQL = f"""
WITH model AS (SELECT * FROM ({TOKEN_CTES}, {nb_model_ctes()} SELECT * FROM model)),
stok AS (SELECT * FROM ({STREAM_SETUP_CTES}, {SPLIT_CTES} SELECT imsi, token, split FROM ctok)),
{nb_score_ctes("stok")}
SELECT imsi, prediction, loglik FROM pred"""

STREAM_DAILY_ACTIVITY_SQL = "WITH" + STREAM_SESSION_CTES + """,
x AS (SELECT *, epoch_us(load_ts) - epoch_us(call_start_ts) <= CAST(72 AS BIGINT) * 3600 * 1000000 AS on_time FROM sess)
SELECT product, call_start_dt, count(*) FILTER (WHERE on_time) AS sessions,
       count(DISTINCT imsi) FILTER (WHERE on_time) AS subscribers,
       count(*) FILTER (WHERE NOT on_time) AS dropped
FROM x GROUP BY product, call_start_dt HAVING count(*) FILTER (WHERE on_time) > 0"""

STREAM_UNMATCHED_TAC_SUMMARY_SQL = STREAM_SETUP_CTES + """,
x AS (SELECT *, load_ts <= call_start_ts + INTERVAL 72 HOUR AS on_time FROM unmatched)
SELECT call_start_dt, imei_8, count(*) FILTER (WHERE on_time) AS sessions,
       count(DISTINCT imsi) FILTER (WHERE on_time) AS subscribers, count(*) FILTER (WHERE NOT on_time) AS dropped
FROM x GROUP BY ALL"""
