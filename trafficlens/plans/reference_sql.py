"""Reference SQL (DuckDB dialect) stating what the set-up, training and scoring jobs return.

The statements are written in a different form from the Spark plans, so a test comparing
the two checks the plans rather than repeating them: matching runs round by round with
anti joins, and naive Bayes scores every document against the whole vocabulary.
Tables are read by name: device_catalog, feed_3g, feed_4g, catalog_file.
"""

FEATURE_LIST = ("app_thr_id, gi_xdr_protocol_id, gi_xdr_dest_ip, gi_xdr_url_host, gi_xdr_app_id, "
                "gi_xdr_trans_proto, gi_proto_info_ua, gi_proto_info_ua_content")


def _fw(c: str) -> str:
    return f"rtrim(substring(CAST({c} AS VARCHAR), 1, 20), ' ') AS {c}"


_SHAPE = ", ".join(_fw(c) for c in FEATURE_LIST.split(", "))

# Catalog lines with the resolved label, and the labelled (matching) lines.
CATALOG_CTES = """
cat_all AS (
  SELECT *, CASE WHEN contains(m2m_or_human2, 'Human') OR contains(m2m_or_human2, 'M2M')
                 THEN m2m_or_human2 ELSE m2m_or_human1 END AS m2m_or_human
  FROM device_catalog),
cat AS (SELECT * FROM cat_all WHERE m2m_or_human IS NOT NULL AND m2m_or_human <> '')"""

# Valid sessions of both feeds, shaped into the 14 session columns.
SESSION_CTES = f"""
sess AS (
  SELECT imsi, imei, substring(imei, 1, 8) AS imei_8, substring(imei, 1, 7) AS imei_7,
         substring(imei, 1, 6) AS imei_6, {_SHAPE}, '3G' AS product
  FROM feed_3g WHERE imsi IS NOT NULL AND imsi <> '' AND imei IS NOT NULL AND imei <> ''
  UNION ALL
  SELECT imsi, imei, substring(imei, 1, 8), substring(imei, 1, 7), substring(imei, 1, 6),
         {_SHAPE}, '4G'
  FROM feed_4g WHERE imsi IS NOT NULL AND imsi <> '' AND imei IS NOT NULL AND imei <> '')"""

# Three matching rounds; each round removes the IMEIs matched before it.
MATCH_CTES = """
m8 AS (SELECT s.*, c.*, '8C_MATCH' AS imei_match FROM sess s JOIN cat c ON s.imei_8 = c.imeitac),
r7 AS (SELECT * FROM sess WHERE imei NOT IN (SELECT DISTINCT imei FROM m8)),
m7 AS (SELECT s.*, c.*, '7C_MATCH' AS imei_match FROM r7 s JOIN cat c ON s.imei_7 = c.imeitac),
r6 AS (SELECT * FROM r7 WHERE imei NOT IN (SELECT DISTINCT imei FROM m7)),
m6 AS (SELECT s.*, c.*, '6C_MATCH' AS imei_match FROM r6 s JOIN cat c ON s.imei_6 = c.imeitac),
unmatched AS (SELECT * FROM r6 WHERE imei NOT IN (SELECT DISTINCT imei FROM m6)),
matched AS (SELECT * FROM m8 UNION ALL SELECT * FROM m7 UNION ALL SELECT * FROM m6)"""

SETUP_CTES = "WITH" + CATALOG_CTES + "," + SESSION_CTES + "," + MATCH_CTES

MATCHED_COLUMN_LIST = (
    "imsi, imei, imei_8, imei_7, imei_6, " + FEATURE_LIST + ", product, imeitac, marketingname, "
    "manufacturer, band, brand, model, os, nfc_enabled, bluetooth_enabled, wlan_enabled, device_type, "
    "m2m_or_human2, m2m_or_human1, m2m_or_human, imei_match")

SESSION_COLUMN_LIST = "imsi, imei, imei_8, imei_7, imei_6, " + FEATURE_LIST + ", product"

LABELLED_SESSIONS_SQL = SETUP_CTES + f"\nSELECT {MATCHED_COLUMN_LIST} FROM matched"
UNMATCHED_SESSIONS_SQL = SETUP_CTES + f"\nSELECT {SESSION_COLUMN_LIST} FROM unmatched"

# Split and tokens: the remainder of the subscriber number, and the eight features unpivoted.
SPLIT_CTES = """
split AS (
  SELECT *, CASE WHEN NOT regexp_full_match(trim(imsi), '[0-9]+') THEN NULL
                 WHEN TRY_CAST(right(trim(imsi), 1) AS INTEGER) % 5 = 0 THEN 'test' ELSE 'train' END AS split
  FROM matched),
unp AS (
  SELECT imsi, imei, m2m_or_human, split, attribute, value FROM split
  UNPIVOT INCLUDE NULLS (value FOR attribute IN (""" + FEATURE_LIST + """))
  WHERE split IS NOT NULL),
ctok AS (
  SELECT imsi, imei, m2m_or_human, split,
         substring(attribute || '-' || regexp_replace(value, ' ', '_'), 1, 40) AS token
  FROM unp WHERE value IS NOT NULL),
rtok AS (
  SELECT imsi, imei, m2m_or_human, split, attribute || '-' || value AS token
  FROM unp WHERE value IS NOT NULL)"""

TOKEN_CTES = SETUP_CTES + "," + SPLIT_CTES


def nb_model_ctes(tokens: str = "ctok", alpha: str = "1.0") -> str:
    """Model over the training documents of a token CTE (dense: vocabulary x classes)."""
    return f"""
docs AS (SELECT DISTINCT imsi, m2m_or_human, token FROM {tokens} WHERE split = 'train'),
classes AS (SELECT m2m_or_human AS category, count(DISTINCT imsi) AS class_docs FROM docs GROUP BY 1),
vocab AS (SELECT DISTINCT token FROM docs),
seen AS (SELECT token, m2m_or_human AS category, count(*) AS n FROM docs GROUP BY 1, 2),
model AS (
  SELECT v.token, c.category, coalesce(s.n, 0) AS n, c.class_docs,
         (coalesce(s.n, 0) + {alpha}) / (c.class_docs + 2 * {alpha}) AS prob,
         c.class_docs / (SELECT sum(class_docs) FROM classes) AS prior
  FROM vocab v CROSS JOIN classes c LEFT JOIN seen s ON s.token = v.token AND s.category = c.category)"""


def nb_score_ctes(tokens: str = "ctok") -> str:
    """Dense scoring: each test document against every vocabulary token and class."""
    return f"""
tdocs AS (SELECT DISTINCT imsi, token FROM {tokens} WHERE split = 'test'),
dense AS (
  SELECT d.imsi, m.category,
         ln(any_value(m.prior)) + sum(CASE WHEN t.token IS NOT NULL THEN ln(m.prob) ELSE ln(1 - m.prob) END) AS loglik
  FROM (SELECT DISTINCT imsi FROM tdocs) d CROSS JOIN model m
  LEFT JOIN tdocs t ON t.imsi = d.imsi AND t.token = m.token
  GROUP BY d.imsi, m.category),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY imsi ORDER BY round(loglik, 9) DESC, category) AS rank FROM dense),
pred AS (SELECT imsi, category AS prediction, loglik FROM ranked WHERE rank = 1)"""


SCORE_CTES = TOKEN_CTES + "," + nb_model_ctes() + "," + nb_score_ctes()

SCORE_RESULT_SQL = SCORE_CTES + """
SELECT DISTINCT p.imsi, p.prediction, p.loglik, s.imei, s.m2m_or_human
FROM pred p JOIN (SELECT DISTINCT imsi, imei, m2m_or_human FROM split WHERE split = 'test') s ON s.imsi = p.imsi"""

FEATURES_SQL_LIST = FEATURE_LIST


def _with(*ctes: str) -> str:
    return "WITH" + ",".join(ctes)


# -- feeds ---------------------------------------------------------------------------------

SCAN_FEED_PROJECTION_SQL = f"SELECT imsi, imei, {FEATURE_LIST} FROM feed_3g"

_VALID = "imsi IS NOT NULL AND imsi <> '' AND imei IS NOT NULL AND imei <> ''"

FILTER_VALID_SESSIONS_SQL = f"""
SELECT xdr_id, '3G' AS product, imsi, imei FROM feed_3g WHERE {_VALID}
UNION ALL SELECT xdr_id, '4G', imsi, imei FROM feed_4g WHERE {_VALID}"""

INVALID_SESSION_ROWS_SQL = f"""
SELECT xdr_id, product, imsi, imei,
       CASE WHEN imsi IS NULL OR imsi = '' THEN 'imsi' ELSE 'imei' END AS reason
FROM (SELECT *, '3G' AS product FROM feed_3g UNION ALL SELECT *, '4G' FROM feed_4g)
WHERE NOT ({_VALID})"""

SHAPE_FEED_SESSIONS_SQL = _with(SESSION_CTES) + " SELECT * FROM sess WHERE product = '4G'"

IMEI_PREFIXES_SQL = """
SELECT xdr_id, imei, left(imei, 8) AS imei_8, left(imei, 7) AS imei_7, left(imei, 6) AS imei_6 FROM feed_3g"""

FIXED_WIDTH_FEATURES_SQL = f"SELECT xdr_id, {_SHAPE} FROM feed_3g"

UNION_TAGGED_FEEDS_SQL = _with(SESSION_CTES) + " SELECT * FROM sess"

FILTER_CALL_DATE_SQL = "SELECT * FROM feed_3g WHERE call_start_dt = DATE '2026-10-05'"

_BOTH_FEEDS = "(SELECT *, '3G' AS product FROM feed_3g UNION ALL SELECT *, '4G' FROM feed_4g)"

DEDUP_FEED_RECORDS_SQL = f"""
SELECT product, xdr_id, imsi, imei, call_start_ts, call_start_dt, {FEATURE_LIST}, load_ts
FROM (SELECT *, row_number() OVER (PARTITION BY product, xdr_id ORDER BY load_ts) AS rn FROM {_BOTH_FEEDS})
WHERE rn = 1"""

LATE_SESSION_REPORT_SQL = f"""
WITH raw AS (SELECT * FROM {_BOTH_FEEDS}),
deliveries AS (SELECT product, xdr_id, count(*) AS n FROM raw GROUP BY ALL),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product, xdr_id ORDER BY load_ts) AS rn
                         FROM raw) WHERE rn = 1),
d AS (SELECT f.product, f.call_start_dt, (epoch_us(f.load_ts) - epoch_us(f.call_start_ts)) / 1e6 AS delay, x.n
      FROM first f JOIN deliveries x USING (product, xdr_id))
SELECT product, call_start_dt, count(*) AS sessions, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_24h, CAST(max(delay) AS DOUBLE) AS max_delay_s,
       count(*) FILTER (WHERE n > 1) AS repeated
FROM d GROUP BY ALL"""

_ALL_FEED_COLUMNS = ("xdr_id", "imsi", "imei", "call_start_ts", "call_start_dt") + tuple(
    FEATURE_LIST.split(", ")) + ("load_ts",)


def _stats(table: str) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
             f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {table}"
             for c in _ALL_FEED_COLUMNS]
    return " UNION ALL ".join(parts)


FEED_COLUMN_STATISTICS_SQL = _stats("feed_3g") + " UNION ALL " + _stats("feed_4g")

FEED_ID_QUALITY_SQL = f"""
SELECT product, count(*) AS rows,
  count(*) FILTER (WHERE imsi IS NULL) AS imsi_null, count(*) FILTER (WHERE imsi = '') AS imsi_empty,
  count(*) FILTER (WHERE imsi <> '' AND NOT regexp_full_match(imsi, '[0-9]+')) AS imsi_not_digits,
  count(*) FILTER (WHERE imei IS NULL) AS imei_null, count(*) FILTER (WHERE imei = '') AS imei_empty,
  count(*) FILTER (WHERE imei <> '' AND NOT regexp_full_match(imei, '[0-9]{{15}}')) AS imei_not_15,
  count(*) FILTER (WHERE NOT ({_VALID})) AS invalid
FROM {_BOTH_FEEDS} GROUP BY product"""

TOP_SUBSCRIBERS_BY_SESSIONS_SQL = f"""
WITH v AS (SELECT product, imsi FROM {_BOTH_FEEDS} WHERE {_VALID}),
c AS (SELECT product, imsi, count(*) AS sessions FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY sessions DESC, imsi) AS rank,
             sessions / sum(sessions) OVER (PARTITION BY product) AS share FROM c)
SELECT product, rank, imsi, sessions, share FROM r WHERE rank <= 20"""

# -- catalog -------------------------------------------------------------------------------

RESOLVE_CATALOG_LABEL_SQL = _with(CATALOG_CTES) + " SELECT imeitac, m2m_or_human2, m2m_or_human1, m2m_or_human FROM cat_all"
FILTER_LABELLED_CATALOG_SQL = _with(CATALOG_CTES) + " SELECT imeitac, m2m_or_human FROM cat"
STAGE_LABELLED_CATALOG_SQL = _with(CATALOG_CTES) + " SELECT * FROM cat"

CATALOG_COLUMN_LIST = ("imeitac, marketingname, manufacturer, band, brand, model, os, nfc_enabled, "
                       "bluetooth_enabled, wlan_enabled, device_type, m2m_or_human2, m2m_or_human1")

# Fields are the matches of a quoted or unquoted field followed by ';' (a different
# method from the Spark parser, which splits on separators outside quotes).
_FIELD_CTES = """
body AS (SELECT line_no, line, regexp_replace(line, '\\r$', '') AS l FROM catalog_file WHERE line_no > 1),
fields AS (SELECT line_no, line, regexp_extract_all(l || ';', '("(?:[^"]|"")*"|[^;"]*);', 1) AS f FROM body),
clean AS (SELECT line_no, line, list_transform(f, lambda x: nullif(CASE WHEN x LIKE '"%"' AND length(x) >= 2
             THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, '')) AS f FROM fields)"""

_LOADED_SELECT = ", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(CATALOG_COLUMN_LIST.split(", ")))

LOAD_CATALOG_FILE_SQL = _with(_FIELD_CTES) + f" SELECT {_LOADED_SELECT} FROM clean WHERE len(f) = 13"
CATALOG_FILE_REJECTS_SQL = _with(_FIELD_CTES) + " SELECT line_no, line FROM clean WHERE len(f) <> 13"

UPSERT_CATALOG_DELIVERY_SQL = _with(_FIELD_CTES, f"""
delivery AS (SELECT {_LOADED_SELECT} FROM clean WHERE len(f) = 13)""") + f"""
SELECT {CATALOG_COLUMN_LIST} FROM device_catalog
WHERE imeitac NOT IN (SELECT imeitac FROM delivery WHERE imeitac IS NOT NULL)
UNION ALL SELECT {CATALOG_COLUMN_LIST} FROM delivery WHERE imeitac IS NOT NULL"""

_LABEL_EXPR = ("CASE WHEN contains(m2m_or_human2, 'Human') OR contains(m2m_or_human2, 'M2M') "
               "THEN m2m_or_human2 ELSE m2m_or_human1 END")

CATALOG_DELIVERY_CHANGES_SQL = _with(_FIELD_CTES, f"""
delivery AS (SELECT {_LOADED_SELECT} FROM clean WHERE len(f) = 13),
nl AS (SELECT imeitac, count(*) AS new_lines,
              list_sort(coalesce(list(DISTINCT lab) FILTER (WHERE lab IS NOT NULL AND lab <> ''), [])) AS new_labels
       FROM (SELECT imeitac, {_LABEL_EXPR} AS lab FROM delivery WHERE imeitac IS NOT NULL) GROUP BY imeitac),
ol AS (SELECT imeitac, count(*) AS old_lines,
              list_sort(coalesce(list(DISTINCT lab) FILTER (WHERE lab IS NOT NULL AND lab <> ''), [])) AS old_labels
       FROM (SELECT imeitac, {_LABEL_EXPR} AS lab FROM device_catalog) GROUP BY imeitac)""") + """
SELECT n.imeitac, coalesce(o.old_lines, 0) AS old_lines, n.new_lines,
       coalesce(o.old_labels, CAST([] AS VARCHAR[])) AS old_labels, n.new_labels,
       CASE WHEN coalesce(o.old_lines, 0) = 0 THEN 'insert'
            WHEN coalesce(o.old_labels, CAST([] AS VARCHAR[])) <> n.new_labels THEN 'label_change'
            ELSE 'update' END AS change
FROM nl n LEFT JOIN ol o USING (imeitac)"""

CATALOG_TAC_CONFLICTS_SQL = _with(CATALOG_CTES) + """
SELECT imeitac, count(*) AS lines, list_sort(list(DISTINCT m2m_or_human)) AS labels,
       len(list(DISTINCT m2m_or_human)) > 1 AS conflict
FROM cat GROUP BY imeitac HAVING count(*) >= 2"""

# -- matching --------------------------------------------------------------------------------

MATCH_PREFIX_TIER_SQL = SETUP_CTES + """
SELECT imsi, imei, product, imeitac, m2m_or_human, imei_match FROM m8"""

REMOVE_MATCHED_SESSIONS_SQL = SETUP_CTES + " SELECT imsi, imei, product FROM r7"

MATCH_LONGEST_PREFIX_SQL = SETUP_CTES + """
SELECT imsi, imei, product, imeitac, m2m_or_human, imei_match FROM matched"""

MATCH_TIER_COUNTS_SQL = SETUP_CTES + """,
rows_by AS (SELECT product, imei_match AS tier, imsi, imei FROM matched
            UNION ALL SELECT product, 'UNMATCHED', imsi, imei FROM unmatched),
c AS (SELECT product, tier, count(*) AS rows, count(DISTINCT (imsi, imei)) AS sessions FROM rows_by GROUP BY ALL),
grid AS (SELECT * FROM (VALUES ('3G'), ('4G')) p(product),
                       (VALUES ('8C_MATCH'), ('7C_MATCH'), ('6C_MATCH'), ('UNMATCHED')) t(tier))
SELECT g.product, g.tier, coalesce(c.rows, 0) AS rows, coalesce(c.sessions, 0) AS sessions
FROM grid g LEFT JOIN c USING (product, tier)"""

# Coverage per network and call date: each valid session in the tier of its longest
# prefix found among the labelled TACs (the same per-IMEI outcome as the three rounds).
MATCH_RATE_BY_CALL_DATE_SQL = "WITH" + CATALOG_CTES + """,
v AS (SELECT '3G' AS product, call_start_dt, imei FROM feed_3g
      WHERE imsi IS NOT NULL AND imsi <> '' AND imei IS NOT NULL AND imei <> ''
      UNION ALL
      SELECT '4G', call_start_dt, imei FROM feed_4g
      WHERE imsi IS NOT NULL AND imsi <> '' AND imei IS NOT NULL AND imei <> ''),
t AS (SELECT *, CASE WHEN substring(imei, 1, 8) IN (SELECT imeitac FROM cat) THEN '8C_MATCH'
                     WHEN substring(imei, 1, 7) IN (SELECT imeitac FROM cat) THEN '7C_MATCH'
                     WHEN substring(imei, 1, 6) IN (SELECT imeitac FROM cat) THEN '6C_MATCH' END AS tier
      FROM v)
SELECT product, call_start_dt, count(*) AS sessions,
       count(*) FILTER (WHERE tier = '8C_MATCH') AS matched_8,
       count(*) FILTER (WHERE tier = '7C_MATCH') AS matched_7,
       count(*) FILTER (WHERE tier = '6C_MATCH') AS matched_6,
       count(*) FILTER (WHERE tier IS NULL) AS unmatched,
       (count(*) - count(*) FILTER (WHERE tier IS NULL)) / count(*) AS match_rate
FROM t GROUP BY product, call_start_dt"""

MATCHED_DEVICE_TIERS_SQL = SETUP_CTES + """,
dev AS (SELECT DISTINCT imei, imeitac, imei_match FROM matched),
ns AS (SELECT imei, count(*) AS sessions FROM sess GROUP BY imei),
nl AS (SELECT imeitac, count(*) AS lines FROM cat GROUP BY imeitac)
SELECT d.imei, d.imeitac, d.imei_match, ns.sessions, nl.lines
FROM dev d JOIN ns USING (imei) JOIN nl USING (imeitac)"""

UNMATCHED_TAC_SUMMARY_SQL = SETUP_CTES + """
SELECT imei_8, count(*) AS sessions, count(DISTINCT imsi) AS subscribers, count(DISTINCT imei) AS devices
FROM unmatched GROUP BY imei_8"""

SUBSCRIBER_LABEL_CONFLICTS_SQL = SETUP_CTES + """
SELECT imsi, list_sort(list(DISTINCT m2m_or_human)) AS labels, count(DISTINCT imei) AS devices, count(*) AS rows
FROM matched GROUP BY imsi HAVING count(DISTINCT m2m_or_human) >= 2"""

REPLACE_MATCHED_TABLE_SQL = LABELLED_SESSIONS_SQL

BUCKET_SESSIONS_BY_IMSI_SQL = SETUP_CTES + " SELECT imsi, imei, m2m_or_human, imei_match, product FROM matched"

NUMBER_SESSIONS_BY_IMSI_SQL = SETUP_CTES + f"""
SELECT row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in
    ["imsi", "imei", "product", "imeitac"] + [c for c in MATCHED_COLUMN_LIST.split(", ")
                                              if c not in ("imsi", "imei", "product", "imeitac")])}) AS recno,
       {MATCHED_COLUMN_LIST}
FROM matched"""

# -- splits, tokens, weights ---------------------------------------------------------------

SPLIT_TRAIN_TEST_SQL = TOKEN_CTES + " SELECT DISTINCT imsi, split FROM split WHERE split IS NOT NULL"

UNPIVOT_SESSION_FEATURES_SQL = TOKEN_CTES + """
SELECT imsi, imei, m2m_or_human, attribute, value FROM unp WHERE split = 'train'"""

RAW_TOKENS_SQL = TOKEN_CTES + " SELECT imsi, imei, m2m_or_human, split, token FROM rtok"
CLEAN_TOKENS_SQL = TOKEN_CTES + " SELECT imsi, imei, m2m_or_human, split, token FROM ctok"


def _tfidf_ctes(split: str, name: str) -> str:
    return f"""
{name}_tf AS (SELECT imsi, token AS term, count(*) AS count,
                     count(*) / sum(count(*)) OVER (PARTITION BY imsi) AS tf
              FROM ctok WHERE split = '{split}' GROUP BY imsi, token),
{name}_idf AS (SELECT term, ln((SELECT count(DISTINCT imsi) FROM {name}_tf) / count(*)) AS idf
               FROM {name}_tf GROUP BY term),
{name}_w AS (SELECT t.imsi, t.term, t.tf, i.idf, t.tf * i.idf AS tf_idf
             FROM {name}_tf t JOIN {name}_idf i USING (term))"""


WEIGHT_CTES = TOKEN_CTES + "," + _tfidf_ctes("train", "tr") + "," + _tfidf_ctes("test", "te")

TERM_FREQUENCY_SQL = WEIGHT_CTES + " SELECT imsi, term, count, tf FROM tr_tf"
SUBSCRIBER_DOCUMENT_COUNT_SQL = TOKEN_CTES + " SELECT count(DISTINCT imsi) AS documents FROM ctok WHERE split = 'train'"
TFIDF_TRAIN_SQL = WEIGHT_CTES + " SELECT * FROM tr_w"
TFIDF_TEST_RECOMPUTED_SQL = WEIGHT_CTES + " SELECT * FROM te_w"
TFIDF_TEST_TRAIN_IDF_SQL = WEIGHT_CTES + """
SELECT t.imsi, t.term, t.tf, i.idf, t.tf * i.idf AS tf_idf FROM te_tf t JOIN tr_idf i USING (term)"""

ATTACH_LABELS_TO_WEIGHTS_SQL = WEIGHT_CTES + """
SELECT w.*, d.imei, d.m2m_or_human FROM tr_w w
JOIN (SELECT DISTINCT imsi, imei, m2m_or_human FROM split WHERE split = 'train') d USING (imsi)"""

TRAIN_TFIDF_WEIGHTS_SQL = WEIGHT_CTES + """
SELECT w.*, s.imei, s.m2m_or_human FROM tr_w w JOIN (SELECT imsi, imei, m2m_or_human FROM split WHERE split = 'train') s USING (imsi)"""

TOP_LABEL_TERMS_SQL = WEIGHT_CTES + """,
rows_w AS (SELECT w.*, s.imei, s.m2m_or_human FROM tr_w w
           JOIN (SELECT imsi, imei, m2m_or_human FROM split WHERE split = 'train') s USING (imsi)
           WHERE s.m2m_or_human IN ('Human', 'M2M')),
r AS (SELECT *, row_number() OVER (PARTITION BY m2m_or_human ORDER BY tf_idf DESC, term, imsi, imei) AS rank FROM rows_w)
SELECT m2m_or_human, rank, term, tf_idf, imsi, imei FROM r WHERE rank <= 20"""

TOP_LABEL_TERMS_DISTINCT_SQL = WEIGHT_CTES + """,
best AS (SELECT d.m2m_or_human, w.term, max(w.tf_idf) AS weight FROM tr_w w
         JOIN (SELECT DISTINCT imsi, m2m_or_human FROM split WHERE split = 'train') d USING (imsi)
         WHERE d.m2m_or_human IN ('Human', 'M2M') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY m2m_or_human ORDER BY weight DESC, term) AS rank FROM best)
SELECT m2m_or_human, rank, term, weight FROM r WHERE rank <= 20"""

# -- naive Bayes ----------------------------------------------------------------------------

NB_TOKEN_COUNTS_SQL = TOKEN_CTES + "," + nb_model_ctes() + """
SELECT s.token, s.category, s.n AS doc_count, c.class_docs FROM seen s JOIN classes c USING (category)"""

NB_MODEL_SQL = TOKEN_CTES + "," + nb_model_ctes() + """
SELECT token, category, prob, prior, ln(1 - prob) AS log_absent FROM model"""

NB_MODEL_RAW_TOKENS_SQL = TOKEN_CTES + "," + nb_model_ctes("rtok") + """
SELECT token, category, prob, prior, ln(1 - prob) AS log_absent FROM model"""

TRAIN_NB_MODEL_SQL = TOKEN_CTES + "," + nb_model_ctes() + """
SELECT token, category, n AS doc_count, class_docs, prob, prior FROM model"""

NB_PREDICT_SQL = SCORE_CTES + " SELECT * FROM pred"
NB_CLASS_SCORES_SQL = SCORE_CTES + " SELECT imsi, category, loglik, CAST(rank AS INTEGER) AS rank FROM ranked"

PREDICTIONS_PER_SESSION_SQL = SCORE_CTES + """
SELECT s.imsi, s.imei, s.m2m_or_human, p.prediction, p.loglik
FROM split s JOIN pred p USING (imsi) WHERE s.split = 'test'"""

DEVICE_MEAN_LOGLIK_SQL = SCORE_CTES + """
SELECT s.imei, s.m2m_or_human, p.prediction, avg(p.loglik) AS loglik
FROM split s JOIN pred p USING (imsi) WHERE s.split = 'test' GROUP BY ALL"""

SUBSCRIBER_TAC_PAIRS_SQL = TOKEN_CTES + " SELECT DISTINCT imsi, imeitac FROM split WHERE split = 'test'"
SUBSCRIBER_DEVICE_LABELS_SQL = TOKEN_CTES + " SELECT DISTINCT imsi, imei, m2m_or_human FROM split WHERE split = 'test'"

RAW_SCORE_CTES = TOKEN_CTES + "," + nb_model_ctes("rtok") + "," + nb_score_ctes("rtok")
CLASSIFY_SESSIONS_RAW_TOKENS_SQL = RAW_SCORE_CTES + """
SELECT s.imsi, s.imei, s.m2m_or_human, p.prediction, p.loglik
FROM split s JOIN pred p USING (imsi) WHERE s.split = 'test'"""

_RESULT_CTE = """
result AS (SELECT DISTINCT p.imsi, p.prediction, p.loglik, s.imei, s.m2m_or_human
           FROM pred p JOIN (SELECT DISTINCT imsi, imei, m2m_or_human FROM split WHERE split = 'test') s USING (imsi))"""

SCORE_CONFUSION_MATRIX_SQL = SCORE_CTES + "," + _RESULT_CTE + """
SELECT m2m_or_human, prediction, count(*) AS rows, count(DISTINCT imsi) AS subscribers FROM result GROUP BY ALL"""

SCORE_CLASS_METRICS_SQL = SCORE_CTES + "," + _RESULT_CTE + """,
classes_all AS (SELECT m2m_or_human AS class FROM result UNION SELECT prediction FROM result),
m AS (SELECT c.class,
        (SELECT count(*) FROM result r WHERE r.m2m_or_human = c.class) AS support,
        (SELECT count(*) FROM result r WHERE r.prediction = c.class) AS predicted,
        (SELECT count(*) FROM result r WHERE r.prediction = c.class AND r.m2m_or_human = c.class) AS hits
      FROM classes_all c),
p AS (SELECT *, CASE WHEN predicted > 0 THEN hits / predicted END AS precision,
                CASE WHEN support > 0 THEN hits / support END AS recall FROM m)
SELECT class, support, predicted, hits, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       (SELECT count(*) FILTER (WHERE prediction = m2m_or_human) / count(*) FROM result) AS accuracy
FROM p"""

_FOLD_CTES = f"""
folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5)),
fb AS (SELECT *, CASE WHEN regexp_full_match(trim(imsi), '[0-9]+')
                      THEN TRY_CAST(right(trim(imsi), 1) AS INTEGER) % 5 END AS rem FROM matched),
ftok AS (SELECT DISTINCT rem, imsi, m2m_or_human,
                substring(attribute || '-' || regexp_replace(value, ' ', '_'), 1, 40) AS token
         FROM fb UNPIVOT (value FOR attribute IN ({FEATURE_LIST})) WHERE rem IS NOT NULL),
ftr AS (SELECT f.fold, t.imsi, t.m2m_or_human, t.token FROM folds f JOIN ftok t ON t.rem <> f.fold),
fcls AS (SELECT fold, m2m_or_human AS category, count(DISTINCT imsi) AS nc FROM ftr GROUP BY ALL),
ftot AS (SELECT fold, sum(nc) AS total FROM fcls GROUP BY fold),
fvoc AS (SELECT DISTINCT fold, token FROM ftr),
fseen AS (SELECT fold, token, m2m_or_human AS category, count(*) AS n FROM ftr GROUP BY ALL),
fmodel AS (SELECT v.fold, v.token, c.category, (coalesce(s.n, 0) + 1.0) / (c.nc + 2.0) AS prob, c.nc / t.total AS prior
           FROM fvoc v JOIN fcls c USING (fold) JOIN ftot t USING (fold)
           LEFT JOIN fseen s ON s.fold = v.fold AND s.token = v.token AND s.category = c.category),
fdocs AS (SELECT DISTINCT rem AS fold, imsi, token FROM ftok),
fdense AS (SELECT d.fold, d.imsi, m.category,
                  ln(any_value(m.prior)) + sum(CASE WHEN t.token IS NOT NULL THEN ln(m.prob) ELSE ln(1 - m.prob) END) AS loglik
           FROM (SELECT DISTINCT fold, imsi FROM fdocs) d JOIN fmodel m USING (fold)
           LEFT JOIN fdocs t ON t.fold = d.fold AND t.imsi = d.imsi AND t.token = m.token
           GROUP BY d.fold, d.imsi, m.category),
fpred AS (SELECT fold, imsi, category AS prediction FROM (
            SELECT *, row_number() OVER (PARTITION BY fold, imsi ORDER BY round(loglik, 9) DESC, category) AS r FROM fdense)
          WHERE r = 1),
fres AS (SELECT DISTINCT p.fold, p.imsi, p.prediction, s.imei, s.m2m_or_human
         FROM fpred p JOIN (SELECT DISTINCT rem AS fold, imsi, imei, m2m_or_human FROM fb) s USING (fold, imsi))"""

NB_CROSS_VALIDATION_SQL = SETUP_CTES + "," + _FOLD_CTES + """
SELECT f.fold, coalesce(count(DISTINCT r.imsi), 0) AS subscribers, count(r.imsi) AS rows,
       count(r.imsi) FILTER (WHERE r.prediction = r.m2m_or_human) AS correct,
       CASE WHEN count(r.imsi) > 0 THEN count(r.imsi) FILTER (WHERE r.prediction = r.m2m_or_human) / count(r.imsi) END AS accuracy
FROM folds f LEFT JOIN fres r USING (fold) GROUP BY f.fold"""

_ALPHA_CTES = """
alphas AS (SELECT * FROM (VALUES (0.1), (0.5), (1.0), (2.0), (5.0)) a(alpha)),
adocs AS (SELECT DISTINCT imsi, m2m_or_human, token FROM ctok WHERE split = 'train'),
acls AS (SELECT m2m_or_human AS category, count(DISTINCT imsi) AS nc FROM adocs GROUP BY 1),
avoc AS (SELECT DISTINCT token FROM adocs),
aseen AS (SELECT token, m2m_or_human AS category, count(*) AS n FROM adocs GROUP BY ALL),
amodel AS (SELECT CAST(a.alpha AS DOUBLE) AS alpha, v.token, c.category,
                  (coalesce(s.n, 0) + a.alpha) / (c.nc + 2 * a.alpha) AS prob,
                  c.nc / (SELECT sum(nc) FROM acls) AS prior
           FROM alphas a CROSS JOIN avoc v CROSS JOIN acls c
           LEFT JOIN aseen s ON s.token = v.token AND s.category = c.category),
atest AS (SELECT DISTINCT imsi, token FROM ctok WHERE split = 'test'),
adense AS (SELECT m.alpha, d.imsi, m.category,
                  ln(any_value(m.prior)) + sum(CASE WHEN t.token IS NOT NULL THEN ln(m.prob) ELSE ln(1 - m.prob) END) AS loglik
           FROM (SELECT DISTINCT imsi FROM atest) d CROSS JOIN amodel m
           LEFT JOIN atest t ON t.imsi = d.imsi AND t.token = m.token
           GROUP BY m.alpha, d.imsi, m.category),
apred AS (SELECT alpha, imsi, category AS prediction FROM (
            SELECT *, row_number() OVER (PARTITION BY alpha, imsi ORDER BY round(loglik, 9) DESC, category) AS r FROM adense)
          WHERE r = 1),
ares AS (SELECT DISTINCT p.alpha, p.imsi, p.prediction, s.imei, s.m2m_or_human
         FROM apred p JOIN (SELECT DISTINCT imsi, imei, m2m_or_human FROM split WHERE split = 'test') s USING (imsi))"""

NB_ALPHA_SWEEP_SQL = TOKEN_CTES + "," + _ALPHA_CTES + """
SELECT CAST(a.alpha AS DOUBLE) AS alpha, count(r.imsi) AS rows,
       count(r.imsi) FILTER (WHERE r.prediction = r.m2m_or_human) AS correct,
       CASE WHEN count(r.imsi) > 0 THEN count(r.imsi) FILTER (WHERE r.prediction = r.m2m_or_human) / count(r.imsi) END AS accuracy
FROM alphas a LEFT JOIN ares r ON CAST(a.alpha AS DOUBLE) = r.alpha GROUP BY a.alpha"""

# Set-up per call date: the date is part of each session, and matching depends only on
# the IMEI, so matching all dates at once gives every date's rows.
_DATED_SESSION_CTES = SESSION_CTES.replace("'3G' AS product", "'3G' AS product, call_start_dt").replace(
    "{shape}, '4G'".format(shape=_SHAPE), "{shape}, '4G', call_start_dt".format(shape=_SHAPE))

PREPARE_BY_CALL_DATE_SQL = ("WITH" + CATALOG_CTES + "," + _DATED_SESSION_CTES + "," + MATCH_CTES
                            + f"\nSELECT {MATCHED_COLUMN_LIST}, call_start_dt FROM matched WHERE call_start_dt IS NOT NULL")
