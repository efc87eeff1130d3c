"""Reference SQL (DuckDB dialect) of the jobs that apply, explain and compare trained models.

As in ``reference_sql``, whose table expressions these statements build on, every document is scored
against the whole vocabulary, and each model is trained from its own copy of the rows.
"""

from trafficlens.plans.reference_sql import (
    _DATED_SESSION_CTES,
    _FIELD_CTES,
    _FOLD_CTES,
    _LABEL_EXPR,
    _LOADED_SELECT,
    CATALOG_COLUMN_LIST,
    CATALOG_CTES,
    DEDUP_FEED_RECORDS_SQL,
    FEATURE_LIST,
    MATCH_CTES,
    SCORE_CTES,
    SETUP_CTES,
    TOKEN_CTES,
    nb_model_ctes,
)

_TOKEN = "substring(attribute || '-' || regexp_replace(value, ' ', '_'), 1, 40)"


def _predictions(name: str, documents: str, model: str, on: str = "true") -> str:
    """The best class of each document (``grp, imsi``); ``on`` finds the model ``m`` of a group of documents ``d``."""
    return f"""
{name} AS (
  SELECT grp, imsi, category AS prediction, loglik FROM (
    SELECT d.grp, d.imsi, m.category,
           ln(any_value(m.prior)) + sum(CASE WHEN t.token IS NOT NULL THEN ln(m.prob) ELSE ln(1 - m.prob) END) AS loglik
    FROM (SELECT DISTINCT grp, imsi FROM {documents}) d JOIN {model} m ON {on}
    LEFT JOIN {documents} t ON t.grp = d.grp AND t.imsi = d.imsi AND t.token = m.token GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY grp, imsi ORDER BY round(loglik, 9) DESC, category) = 1)"""


_UNKNOWN_CTES = TOKEN_CTES + "," + nb_model_ctes() + f""",
utok AS (SELECT DISTINCT 0 AS grp, imsi, {_TOKEN} AS token FROM unmatched UNPIVOT (value FOR attribute IN ({FEATURE_LIST}))),
""" + _predictions("upred", "utok", "model") + """,
unknown AS (SELECT DISTINCT u.imsi, u.imei, p.prediction, p.loglik FROM unmatched u JOIN upred p USING (imsi))"""

CLASSIFY_UNMATCHED_SUBSCRIBERS_SQL = _UNKNOWN_CTES + "\nSELECT * FROM unknown"

SUGGEST_TAC_LABELS_SQL = _UNKNOWN_CTES + """,
votes AS (SELECT substring(imei, 1, 8) AS imei_8, prediction, count(DISTINCT imsi) AS agreeing FROM unknown GROUP BY ALL)
SELECT imei_8, prediction AS suggested_label, CAST(sum(agreeing) OVER (PARTITION BY imei_8) AS BIGINT) AS subscribers, agreeing,
       agreeing / sum(agreeing) OVER (PARTITION BY imei_8) AS share
FROM votes QUALIFY row_number() OVER (PARTITION BY imei_8 ORDER BY agreeing DESC, prediction) = 1"""

EXPLAIN_PREDICTIONS_SQL = SCORE_CTES + """,
pair AS (SELECT a.imsi, a.category AS prediction, b.category AS runner_up
         FROM ranked a JOIN ranked b ON a.imsi = b.imsi AND a.rank = 1 AND b.rank = 2),
part AS (SELECT p.*, t.token, round(ln(a.prob) - ln(1 - a.prob) - (ln(b.prob) - ln(1 - b.prob)), 9) AS contribution
         FROM pair p JOIN tdocs t USING (imsi) JOIN model a ON a.token = t.token AND a.category = p.prediction
         JOIN model b ON b.token = t.token AND b.category = p.runner_up)
SELECT *, CAST(row_number() OVER (PARTITION BY imsi ORDER BY contribution DESC, token) AS INTEGER) AS rank FROM part"""

AUDIT_CATALOG_LABELS_SQL = SETUP_CTES + "," + _FOLD_CTES + """
SELECT imeitac, m2m_or_human, count(DISTINCT imsi) AS subscribers,
       count(DISTINCT imsi) FILTER (WHERE prediction = m2m_or_human) AS agreeing,
       2 * count(DISTINCT imsi) FILTER (WHERE prediction = m2m_or_human) < count(DISTINCT imsi) AS suspect
FROM fb JOIN fpred USING (imsi) GROUP BY ALL"""

_LEFT_OUT = ", ".join(f"('{name}')" for name in ["none", *FEATURE_LIST.split(", ")])

NB_FEATURE_ABLATION_SQL = TOKEN_CTES + f""",
variants AS (SELECT * FROM (VALUES {_LEFT_OUT}) v(left_out)),
vtok AS (SELECT DISTINCT v.left_out, t.split, t.imsi, t.m2m_or_human, t.token
         FROM variants v JOIN ctok t ON split_part(t.token, '-', 1) <> v.left_out),
vdocs AS (SELECT * FROM vtok WHERE split = 'train'),
vcls AS (SELECT left_out, m2m_or_human AS category, count(DISTINCT imsi) AS nc FROM vdocs GROUP BY ALL),
vseen AS (SELECT left_out, token, m2m_or_human AS category, count(*) AS n FROM vdocs GROUP BY ALL),
vmodel AS (SELECT v.left_out AS grp, v.token, c.category, (coalesce(s.n, 0) + 1.0) / (c.nc + 2.0) AS prob,
                  c.nc / sum(c.nc) OVER (PARTITION BY v.left_out, v.token) AS prior
           FROM (SELECT DISTINCT left_out, token FROM vdocs) v JOIN vcls c USING (left_out)
           LEFT JOIN vseen s ON s.left_out = v.left_out AND s.token = v.token AND s.category = c.category),
vtest AS (SELECT DISTINCT left_out AS grp, imsi, token FROM vtok WHERE split = 'test'),
""" + _predictions("vpred", "vtest", "vmodel", "m.grp = d.grp") + """
SELECT grp AS left_out, count(*) AS rows, count(*) FILTER (WHERE prediction = m2m_or_human) AS correct,
       count(*) FILTER (WHERE prediction = m2m_or_human) / count(*) AS accuracy
FROM vpred JOIN (SELECT DISTINCT imsi, imei, m2m_or_human FROM split WHERE split = 'test') USING (imsi) GROUP BY grp"""

_DATED_CTES = "WITH" + CATALOG_CTES + "," + _DATED_SESSION_CTES + "," + MATCH_CTES + f""",
dated AS (SELECT *, CASE WHEN regexp_full_match(trim(imsi), '[0-9]+') THEN TRY_CAST(right(trim(imsi), 1) AS INTEGER) % 5 END AS rem
          FROM matched WHERE call_start_dt IS NOT NULL),
dtok AS (SELECT DISTINCT call_start_dt AS day, imsi, m2m_or_human, rem, {_TOKEN} AS token
         FROM dated UNPIVOT (value FOR attribute IN ({FEATURE_LIST})))"""

SCORE_BY_CALL_DATE_SQL = _DATED_CTES + """,
days AS (SELECT DISTINCT day FROM dtok),
pdocs AS (SELECT DISTINCT d.day, t.imsi, t.m2m_or_human, t.token FROM days d JOIN dtok t ON t.day < d.day AND t.rem <> 0),
pcls AS (SELECT day, m2m_or_human AS category, count(DISTINCT imsi) AS nc FROM pdocs GROUP BY ALL),
pseen AS (SELECT day, token, m2m_or_human AS category, count(*) AS n FROM pdocs GROUP BY ALL),
pmodel AS (SELECT v.day AS grp, v.token, c.category, (coalesce(s.n, 0) + 1.0) / (c.nc + 2.0) AS prob,
                  c.nc / sum(c.nc) OVER (PARTITION BY v.day, v.token) AS prior
           FROM (SELECT DISTINCT day, token FROM pdocs) v JOIN pcls c USING (day)
           LEFT JOIN pseen s ON s.day = v.day AND s.token = v.token AND s.category = c.category),
ptest AS (SELECT DISTINCT day AS grp, imsi, token FROM dtok WHERE rem = 0),
""" + _predictions("ppred", "ptest", "pmodel", "m.grp = d.grp") + """
SELECT DISTINCT call_start_dt, imsi, imei, m2m_or_human, prediction, loglik
FROM dated JOIN ppred USING (imsi) WHERE rem = 0 AND grp = call_start_dt"""

PREDICTION_DRIFT_BY_TAC_SQL = _DATED_CTES + """,
ctok AS (SELECT imsi, m2m_or_human, token, CASE WHEN rem <> 0 THEN 'train' END AS split FROM dtok),
""" + nb_model_ctes() + """,
wide AS (SELECT *, CASE WHEN call_start_dt BETWEEN DATE '2026-10-01' AND DATE '2026-10-07' THEN 1
                        WHEN call_start_dt BETWEEN DATE '2026-10-08' AND DATE '2026-10-14' THEN 2 END AS grp FROM dated),
wtok AS (SELECT DISTINCT w.grp, t.imsi, t.token FROM dtok t JOIN (SELECT DISTINCT grp, call_start_dt FROM wide) w ON w.call_start_dt = t.day
         WHERE w.grp IS NOT NULL),
""" + _predictions("wpred", "wtok", "model") + """,
users AS (SELECT DISTINCT grp, imsi, imeitac, prediction FROM wide JOIN wpred USING (grp, imsi)),
c AS (SELECT imeitac, count(*) FILTER (WHERE grp = 1) AS s1, count(*) FILTER (WHERE grp = 1 AND prediction = 'M2M') AS m1,
             count(*) FILTER (WHERE grp = 2) AS s2, count(*) FILTER (WHERE grp = 2 AND prediction = 'M2M') AS m2
      FROM users GROUP BY 1)
SELECT imeitac, s1 AS subscribers_1, m1 AS m2m_1, CASE WHEN s1 > 0 THEN m1 / s1 END AS share_1,
       s2 AS subscribers_2, m2 AS m2m_2, CASE WHEN s2 > 0 THEN m2 / s2 END AS share_2,
       s1 > 0 AND s2 > 0 AND 5 * abs(m1 * s2 - m2 * s1) >= s1 * s2 AS changed FROM c"""


def _device_match(name: str, catalog: str) -> str:
    """The first of a device's prefixes that is a labelled TAC, and that TAC's labels."""
    return f"""
{name}_tac AS (SELECT imeitac, list_sort(list(DISTINCT label)) AS labels FROM (SELECT imeitac, {_LABEL_EXPR} AS label FROM {catalog})
               WHERE label <> '' GROUP BY 1),
{name} AS (SELECT d.imei, coalesce(a.imeitac, b.imeitac, c.imeitac) AS tac, coalesce(a.labels, b.labels, c.labels, []) AS labels
           FROM devices d LEFT JOIN {name}_tac a ON a.imeitac = substring(d.imei, 1, 8)
           LEFT JOIN {name}_tac b ON b.imeitac = substring(d.imei, 1, 7) LEFT JOIN {name}_tac c ON c.imeitac = substring(d.imei, 1, 6))"""


REMATCH_AFTER_CATALOG_DELIVERY_SQL = "WITH" + _FIELD_CTES.rstrip().rstrip(",") + f""",
delivery AS (SELECT {_LOADED_SELECT} FROM clean WHERE len(f) = 13),
merged AS (SELECT {CATALOG_COLUMN_LIST} FROM device_catalog WHERE imeitac NOT IN (SELECT imeitac FROM delivery WHERE imeitac IS NOT NULL)
           UNION ALL SELECT {CATALOG_COLUMN_LIST} FROM delivery WHERE imeitac IS NOT NULL),
devices AS (SELECT imei, count(*) AS sessions FROM (SELECT imsi, imei FROM feed_3g UNION ALL SELECT imsi, imei FROM feed_4g)
            WHERE imsi <> '' AND imei <> '' GROUP BY 1),""" + _device_match("o", "device_catalog") + "," + _device_match("n", "merged") + """
SELECT imei, o.tac AS old_imeitac, o.labels AS old_labels, n.tac AS new_imeitac, n.labels AS new_labels, sessions
FROM devices JOIN o USING (imei) JOIN n USING (imei) WHERE o.tac IS DISTINCT FROM n.tac OR o.labels <> n.labels"""

_REAL_IDS = "regexp_full_match(imsi, '[0-9]+') AND regexp_full_match(imei, '[0-9]{15,16}')"

LINK_SHARED_DEVICES_SQL = f"""
WITH RECURSIVE uses AS (SELECT DISTINCT imsi, substring(imei, 1, 14) AS device
                        FROM (SELECT imsi, imei FROM feed_3g UNION ALL SELECT imsi, imei FROM feed_4g) WHERE {_REAL_IDS}),
links AS (SELECT DISTINCT a.imsi AS x, b.imsi AS y FROM uses a JOIN uses b USING (device)),
reach AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON l.x = r.y),
grouped AS (SELECT x AS imsi, min(y) AS group_id, count(*) AS subscribers FROM reach GROUP BY 1)
SELECT imsi, group_id, subscribers, (SELECT count(DISTINCT device) FROM uses u JOIN grouped o USING (imsi) WHERE o.group_id = g.group_id) AS devices
FROM grouped g WHERE subscribers > 1"""

DETECT_MOVED_MACHINE_SIMS_SQL = SETUP_CTES + f""",
kind AS (SELECT imei, min(m2m_or_human) AS kind FROM matched GROUP BY 1
         HAVING count(DISTINCT m2m_or_human) = 1 AND min(m2m_or_human) IN ('M2M', 'Human')),
record AS (SELECT * FROM (SELECT product, xdr_id, imsi, imei, call_start_ts FROM ({DEDUP_FEED_RECORDS_SQL})) JOIN kind USING (imei)
           WHERE {_REAL_IDS}),
placed AS (SELECT *, row_number() OVER (PARTITION BY imsi ORDER BY call_start_ts NULLS FIRST, product, xdr_id) AS n FROM record),
start AS (SELECT b.*, a.imei AS from_imei,
                 (SELECT min(c.n) FROM placed c WHERE c.imsi = b.imsi AND c.n > b.n AND c.kind = 'M2M') AS stop
          FROM placed a JOIN placed b ON b.imsi = a.imsi AND b.n = a.n + 1 WHERE a.kind = 'M2M' AND b.kind = 'Human')
SELECT s.imsi, s.product, s.xdr_id, s.from_imei, s.imei AS to_imei, s.call_start_ts AS started_at, max(p.call_start_ts) AS last_at,
       count(*) AS sessions
FROM start s JOIN placed p ON p.imsi = s.imsi AND p.n >= s.n AND (s.stop IS NULL OR p.n < s.stop) GROUP BY ALL"""

PLAN_3G_SHUTDOWN_SQL = _UNKNOWN_CTES + """,
connection AS (SELECT DISTINCT imsi, imei, imeitac AS tac, m2m_or_human, 'catalog' AS source FROM matched
               UNION ALL SELECT imsi, imei, substring(imei, 1, 8), prediction, 'model' FROM unknown)
SELECT tac, m2m_or_human, source, count(*) AS connections,
       count(*) FILTER (WHERE imei NOT IN (SELECT imei FROM sess WHERE product = '4G')) AS only_3g,
       count(*) FILTER (WHERE imei NOT IN (SELECT imei FROM sess WHERE product = '4G')) / count(*) AS share
FROM connection GROUP BY ALL"""

SHRINK_NB_MODEL_SQL = TOKEN_CTES + "," + nb_model_ctes() + """,
total AS (SELECT sum(class_docs) AS n FROM classes),
cell AS (SELECT token, category, true AS present, n AS docs_n FROM model
         UNION ALL SELECT token, category, false, class_docs - n FROM model),
share AS (SELECT token, docs_n / t.n AS p, sum(docs_n) OVER (PARTITION BY token, category) / t.n AS pc,
                 sum(docs_n) OVER (PARTITION BY token, present) / t.n AS px FROM cell, total t),
gain AS (SELECT token, round(sum(CASE WHEN p > 0 THEN p * ln(p / (pc * px)) ELSE 0 END), 9) AS information FROM share GROUP BY 1),
place AS (SELECT token, row_number() OVER (ORDER BY information DESC, token) AS rank FROM gain),
sizes AS (SELECT CAST(s AS BIGINT) AS size FROM (VALUES (10), (100), (1000), (10000)) v(s)),
small AS (SELECT s.size AS grp, m.* FROM sizes s JOIN place p ON p.rank <= s.size JOIN model m USING (token)),
ttok AS (SELECT DISTINCT s.size AS grp, t.imsi, t.token FROM sizes s, ctok t WHERE t.split = 'test'),
""" + _predictions("spred", "ttok", "small", "m.grp = d.grp") + """,
device AS (SELECT DISTINCT imsi, imei, m2m_or_human FROM split WHERE split = 'test')
SELECT s.size, (SELECT count(*) FROM place WHERE rank <= s.size) AS tokens, count(d.imsi) AS rows,
       count(*) FILTER (WHERE p.prediction = d.m2m_or_human) AS correct,
       CASE WHEN count(d.imsi) > 0 THEN count(*) FILTER (WHERE p.prediction = d.m2m_or_human) / count(d.imsi) END AS accuracy
FROM sizes s LEFT JOIN spred p ON p.grp = s.size LEFT JOIN device d USING (imsi) GROUP BY s.size"""

MAINTAIN_SUBSCRIBER_REGISTER_SQL = _DATED_CTES + """,
ctok AS (SELECT imsi, m2m_or_human, token, CASE WHEN rem <> 0 THEN 'train' END AS split FROM dtok),
""" + nb_model_ctes() + f""",
active AS (SELECT DISTINCT call_start_dt AS day, imsi FROM sess WHERE call_start_dt IS NOT NULL),
label AS (SELECT call_start_dt AS day, imsi, min(m2m_or_human) AS label FROM dated GROUP BY 1, 2 HAVING count(DISTINCT m2m_or_human) = 1),
rtok AS (SELECT DISTINCT day AS grp, imsi, '' AS token FROM active
         UNION SELECT call_start_dt, imsi, {_TOKEN} FROM sess UNPIVOT (value FOR attribute IN ({FEATURE_LIST})) WHERE call_start_dt IS NOT NULL),
""" + _predictions("rpred", "rtok", "model") + """,
held AS (SELECT a.day, a.imsi, coalesce(l.label, p.prediction) AS class, CASE WHEN l.label IS NULL THEN 'model' ELSE 'catalog' END AS source
         FROM active a LEFT JOIN label l USING (day, imsi) JOIN rpred p ON p.grp = a.day AND p.imsi = a.imsi),
series AS (SELECT *, row_number() OVER (PARTITION BY imsi ORDER BY day)
                   - row_number() OVER (PARTITION BY imsi, class, source ORDER BY day) AS island FROM held),
span AS (SELECT imsi, class AS m2m_or_human, source, min(day) AS valid_from, count(*) AS active_days FROM series GROUP BY imsi, class, source, island)
SELECT imsi, m2m_or_human, source, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY imsi ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to, active_days FROM span"""
