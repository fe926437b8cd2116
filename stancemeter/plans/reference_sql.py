"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each constant is one complete statement over views named comments,
submissions, labeled_data and state_regions.  They restate what a job
returns in plain SQL: the tests run them in DuckDB and compare with the Spark
job's rows.  The statements share common table expressions, built once below
from the same patterns the Spark expressions use.  DuckDB lower-cases by the
simple Unicode mapping, so the one letter of the test data whose full mapping
differs (U+0130, capital I with dot) is mapped by hand first.
"""

from __future__ import annotations

from stancemeter.functions.text import MARKUP_PATTERN, URL_PATTERN, WHITESPACE_CLASS

# One punctuation character, or the longest run of other characters than white
# space that neither starts nor ends with punctuation.
TOKEN_PATTERN = (
    rf"[?.,!:;]|[^{WHITESPACE_CLASS}?.,!:;](?:[^{WHITESPACE_CLASS}]*[^{WHITESPACE_CLASS}?.,!:;])?"
)
COMMENTS_ROUND_TRIP_SQL = "SELECT * FROM comments"
LABELS_ROUND_TRIP_SQL = "SELECT Input_id, labeldem, labelgop, labeldjt FROM labeled_data"

_PUNCT_LIST = "('?', '.', ',', '!', ':', ';')"


def _text_ctes(src: str, prefix: str) -> str:
    """CTEs that add _clean, tokens, word slots, the four strings and features to ``src``."""
    return f"""
{prefix}_clean AS (
  SELECT *, regexp_replace(regexp_replace(replace(replace(body, chr(10), ' '), chr(9), ' '),
           '{MARKUP_PATTERN}', '', 'g'), '{URL_PATTERN}', '', 'g') AS _clean
  FROM {src}),
{prefix}_tok AS (
  SELECT *, regexp_extract_all(lower(replace(_clean, chr(304), 'i' || chr(775))), '{TOKEN_PATTERN}') AS tokens FROM {prefix}_clean),
{prefix}_slots AS (
  SELECT *, list_transform(tokens, lambda t: CASE WHEN t IN {_PUNCT_LIST} THEN NULL ELSE t END) AS _w
  FROM {prefix}_tok),
{prefix}_grams AS (
  SELECT *,
    CASE WHEN tokens IS NULL THEN NULL ELSE coalesce(array_to_string(tokens, ' '), '') END AS parsed_text,
    CASE WHEN _w IS NULL THEN NULL ELSE coalesce(array_to_string(_w, ' '), '') END AS unigrams,
    CASE WHEN _w IS NULL THEN NULL ELSE coalesce(array_to_string(
      list_transform(range(1, len(_w)), lambda i: _w[i] || '_' || _w[i + 1]), ' '), '') END AS bigrams,
    CASE WHEN _w IS NULL THEN NULL ELSE coalesce(array_to_string(
      list_transform(range(1, len(_w) - 1), lambda i: _w[i] || '_' || _w[i + 1] || '_' || _w[i + 2]), ' '), '')
      END AS trigrams
  FROM {prefix}_slots),
{prefix}_feat AS (
  SELECT *, CASE WHEN unigrams IS NULL THEN NULL ELSE
    [unigrams, bigrams, trigrams] || string_split(unigrams, ' ') || string_split(bigrams, ' ')
    || string_split(trigrams, ' ') END AS features
  FROM {prefix}_grams)"""


_LABELLED = (
    """
lab AS (
  SELECT c.id, c.body, l.labeldjt,
    coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(l.labeldjt) AS DOUBLE)) AS BIGINT) = 1 AS INTEGER), 0) AS positive,
    coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(l.labeldjt) AS DOUBLE)) AS BIGINT) = -1 AS INTEGER), 0) AS negative
  FROM comments c JOIN labeled_data l ON l.Input_id = c.id
  WHERE c.body IS NOT NULL),"""
    + _text_ctes("lab", "lab")
)

_VOCABULARY = (
    _LABELLED
    + """,
lab_rows AS (SELECT row_number() OVER () AS rid, features FROM lab_feat),
lab_terms AS (SELECT rid, unnest(features) AS term FROM lab_rows),
term_stats AS (
  SELECT term, count(DISTINCT rid) AS doc_freq, count(*) AS total_count FROM lab_terms GROUP BY term),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS rank,
         CAST(doc_freq AS BIGINT) AS doc_freq, CAST(total_count AS BIGINT) AS total_count
  FROM term_stats WHERE doc_freq >= 10
  QUALIFY rank < 262144),
weights AS (
  SELECT term,
    ((('0x' || substr(md5('p' || term), 1, 4))::BIGINT % 9) - 4) / 64.0 AS w_pos,
    ((('0x' || substr(md5('n' || term), 1, 4))::BIGINT % 9) - 4) / 64.0 AS w_neg
  FROM vocab)"""
)

_SCORED = (
    "WITH "
    + _VOCABULARY
    + """,
rep AS (
  SELECT c.*, s.id AS submission_id, s.score AS s_score
  FROM comments c JOIN submissions s ON substr(c.link_id, 4) = s.id
  WHERE c.body IS NOT NULL AND NOT starts_with(c.body, '&gt;') AND strpos(c.body, '/s') = 0),"""
    + _text_ctes("rep", "rep")
    + """,
rep_rows AS (SELECT row_number() OVER () AS rid, * FROM rep_feat),
rep_terms AS (SELECT rid, unnest(features) AS term FROM rep_rows),
rep_score AS (
  SELECT t.rid, sum(coalesce(w.w_pos, 0)) AS sp, sum(coalesce(w.w_neg, 0)) AS sn
  FROM rep_terms t LEFT JOIN weights w ON t.term = w.term GROUP BY t.rid),
scored AS (
  SELECT r.id AS comment_id, r.submission_id, r.created_utc AS created_time,
    DATE '1970-01-01' + CAST(floor(r.created_utc / 86400) AS INTEGER) AS date,
    r.score AS c_score, r.s_score, r.author_flair_text AS com_state, r.retrieved_on, r.community, r.author,
    CASE WHEN r.author_flair_text IN (SELECT name FROM state_regions WHERE kind IN ('state', 'district'))
         THEN r.author_flair_text ELSE 'not_state' END AS state,
    1.0 / (1.0 + exp(-(x.sp - 1.25))) AS p_pos,
    1.0 / (1.0 + exp(-(x.sn - 1.25))) AS p_neg
  FROM rep_rows r JOIN rep_score x ON r.rid = x.rid),
flagged AS (
  SELECT *, CAST(p_pos > 0.2 AS INTEGER) AS pos_flag, CAST(p_neg > 0.25 AS INTEGER) AS neg_flag FROM scored)
"""
)


def _shares(key: str, where: str = "") -> str:
    return (
        f"SELECT {key}, sum(pos_flag)::DOUBLE / count(*) AS pos_prob, "
        f"sum(neg_flag)::DOUBLE / count(*) AS neg_prob FROM flagged {where} GROUP BY {key}"
    )


def _comment_text(select: str) -> str:
    return "WITH " + _text_ctes("comments", "all") + "\n" + select


STRIP_MARKUP_SQL = """
SELECT id, regexp_replace(replace(replace(body, chr(10), ' '), chr(9), ' '), '{m}', '', 'g') AS markup_free
FROM comments""".format(m=MARKUP_PATTERN)

STRIP_URLS_SQL = """
SELECT id, regexp_replace(regexp_replace(replace(replace(body, chr(10), ' '), chr(9), ' '), '{m}', '', 'g'),
                          '{u}', '', 'g') AS url_free
FROM comments""".format(m=MARKUP_PATTERN, u=URL_PATTERN)

TOKENS_SQL = _comment_text("SELECT id, tokens FROM all_feat")
UNIGRAMS_SQL = _comment_text("SELECT id, unigrams FROM all_feat")
BIGRAMS_SQL = _comment_text("SELECT id, bigrams FROM all_feat")
TRIGRAMS_SQL = _comment_text("SELECT id, trigrams FROM all_feat")
SANITIZED_TEXT_SQL = _comment_text("SELECT id, parsed_text, unigrams, bigrams, trigrams FROM all_feat")
FEATURE_BAG_SQL = _comment_text("SELECT id, features FROM all_feat")

TERM_DOCUMENT_FREQUENCY_SQL = _comment_text(
    """, all_rows AS (SELECT row_number() OVER () AS rid, features FROM all_feat WHERE body IS NOT NULL),
all_terms AS (SELECT rid, unnest(features) AS term FROM all_rows)
SELECT term, CAST(count(DISTINCT rid) AS BIGINT) AS doc_freq, CAST(count(*) AS BIGINT) AS total_count
FROM all_terms GROUP BY term"""
)

FITTED_VOCABULARY_SQL = "WITH " + _VOCABULARY + "\nSELECT term, rank, doc_freq, total_count FROM vocab"

COMMENT_TERM_COUNTS_SQL = (
    "WITH "
    + _VOCABULARY
    + ","
    + _text_ctes("(SELECT DISTINCT id, retrieved_on, body FROM comments WHERE body IS NOT NULL)", "snap")
    + """,
snap_terms AS (SELECT id, retrieved_on, unnest(features) AS term FROM snap_feat)
SELECT t.id, t.retrieved_on, t.term, CAST(count(*) AS BIGINT) AS count
FROM snap_terms t JOIN vocab v ON t.term = v.term
GROUP BY t.id, t.retrieved_on, t.term"""
)

LABELLED_TRAINING_TABLE_SQL = (
    "WITH " + _LABELLED.rstrip(",") + "\nSELECT id, body, labeldjt, positive, negative, features FROM lab_feat"
)

LABEL_BINARIES_SQL = """
SELECT Input_id, labeldjt,
  coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(labeldjt) AS DOUBLE)) AS BIGINT) = 1 AS INTEGER), 0) AS positive,
  coalesce(CAST(TRY_CAST(trunc(TRY_CAST(trim(labeldjt) AS DOUBLE)) AS BIGINT) = -1 AS INTEGER), 0) AS negative
FROM labeled_data"""

LABEL_CLASS_COUNTS_SQL = (
    "WITH "
    + _LABELLED.rstrip(",").replace("WHERE c.body IS NOT NULL", "")
    + """
, classes(label_class) AS (VALUES ('positive'), ('negative'), ('neither')),
counted AS (
  SELECT CASE WHEN positive = 1 THEN 'positive' WHEN negative = 1 THEN 'negative' ELSE 'neither' END AS label_class,
         count(*) AS n
  FROM lab GROUP BY 1)
SELECT c.label_class, CAST(coalesce(n, 0) AS BIGINT) AS rows FROM classes c LEFT JOIN counted USING (label_class)"""
)

LABELLED_PAIRS_SQL = """
SELECT c.id, c.body, l.labeldem, l.labelgop, l.labeldjt
FROM comments c JOIN labeled_data l ON l.Input_id = c.id"""

POST_CONTEXT_SQL = """
SELECT c.created_utc AS created_time, s.title AS post_title, c.author_flair_text AS com_state, c.body,
       c.id AS comment_id, s.id AS submission_id, s.score AS s_score, c.score AS c_score
FROM comments c JOIN submissions s ON substr(c.link_id, 4) = s.id"""

QUOTE_FREE_BODIES_SQL = """
SELECT id, body FROM comments
WHERE body IS NOT NULL AND NOT starts_with(body, '&gt;') AND strpos(body, '/s') = 0"""

STATE_TAGS_SQL = """
SELECT id, author_flair_text,
  CASE WHEN author_flair_text IN (SELECT name FROM state_regions WHERE kind IN ('state', 'district'))
       THEN author_flair_text ELSE 'not_state' END AS state
FROM comments"""

SUBMISSION_IDS_SQL = "SELECT id, link_id, substr(link_id, 4) AS submission_id FROM comments"

COMMENT_DAYS_SQL = """
SELECT id, created_utc, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS date FROM comments"""

LATEST_SNAPSHOTS_SQL = """
SELECT DISTINCT c.* FROM comments c
JOIN (SELECT id, max(retrieved_on) AS retrieved_on FROM comments GROUP BY id) m
  ON c.id = m.id AND c.retrieved_on = m.retrieved_on"""

MAPPED_REGIONS_SQL = """
SELECT name, postal, kind FROM state_regions WHERE name NOT IN ('District of Columbia', 'Puerto Rico')"""

COMMENTS_AS_STORED_SQL = "SELECT * FROM comments"

SCORED_COMMENTS_SQL = _SCORED + """
SELECT comment_id, submission_id, created_time, date, c_score, s_score, com_state, state,
       p_pos, p_neg, pos_flag, neg_flag FROM flagged"""

COMMENT_SCORES_SQL = _SCORED + "SELECT comment_id, submission_id, p_pos, p_neg FROM flagged"

COMMENT_FLAGS_SQL = _SCORED + "SELECT comment_id, submission_id, p_pos, p_neg, pos_flag, neg_flag FROM flagged"

SHARES_BY_SUBMISSION_SQL = _SCORED + _shares("submission_id")
SHARES_BY_DAY_SQL = _SCORED + _shares("date")
SHARES_BY_STATE_SQL = _SCORED + _shares("state", "WHERE state <> 'not_state'")
SHARES_BY_COMMENT_SCORE_SQL = _SCORED + _shares("c_score")
SHARES_BY_SUBMISSION_SCORE_SQL = _SCORED + _shares("s_score")
SHARES_BY_COMMUNITY_SQL = _SCORED + _shares("community")

SHARES_BY_DAY_WITHOUT_BAD_DAYS_SQL = (
    _SCORED + ", d AS (" + _shares("date") + ") SELECT * FROM d WHERE date IS NULL OR date <> DATE '2018-12-31'"
)

STATE_GAPS_SQL = (
    _SCORED
    + ", s AS ("
    + _shares("state", "WHERE state <> 'not_state'")
    + ") SELECT state, pos_prob, neg_prob, abs(pos_prob - neg_prob) AS gap FROM s"
)

REGION_SHARES_SQL = (
    _SCORED
    + ", s AS ("
    + _shares("state", "WHERE state <> 'not_state'")
    + ") SELECT r.name, s.pos_prob, s.neg_prob FROM state_regions r LEFT JOIN s ON r.name = s.state"
)

STATE_INTENSITY_SQL = (
    _SCORED
    + ", s AS ("
    + _shares("state", "WHERE state <> 'not_state'")
    + """)
SELECT r.name, (s.pos_prob - 0.0) / 0.3 AS pos_intensity, (s.neg_prob - 0.0) / 0.3 AS neg_intensity,
       (abs(s.pos_prob - s.neg_prob) - 0.0) / 0.3 AS gap_intensity
FROM state_regions r LEFT JOIN s ON r.name = s.state
WHERE r.name NOT IN ('District of Columbia', 'Puerto Rico')"""
)

SCORE_POINTS_SQL = (
    _SCORED
    + ", cs AS ("
    + _shares("c_score")
    + "), ss AS ("
    + _shares("s_score")
    + """)
SELECT 'comment' AS report, c_score AS score, 'positive' AS polarity, pos_prob AS share FROM cs
UNION ALL SELECT 'comment', c_score, 'negative', neg_prob FROM cs
UNION ALL SELECT 'submission', s_score, 'positive', pos_prob FROM ss
UNION ALL SELECT 'submission', s_score, 'negative', neg_prob FROM ss"""
)

ALL_REPORTS_SQL = (
    _SCORED
    + """
SELECT 'submission' AS report, submission_id AS key,
       sum(pos_flag)::DOUBLE / count(*) AS pos_prob, sum(neg_flag)::DOUBLE / count(*) AS neg_prob
FROM flagged GROUP BY submission_id
UNION ALL SELECT 'day', strftime(date, '%Y-%m-%d'), sum(pos_flag)::DOUBLE / count(*),
       sum(neg_flag)::DOUBLE / count(*) FROM flagged GROUP BY date
UNION ALL SELECT 'state', state, sum(pos_flag)::DOUBLE / count(*), sum(neg_flag)::DOUBLE / count(*)
FROM flagged WHERE state <> 'not_state' GROUP BY state
UNION ALL SELECT 'comment_score', CAST(c_score AS VARCHAR), sum(pos_flag)::DOUBLE / count(*),
       sum(neg_flag)::DOUBLE / count(*) FROM flagged GROUP BY c_score
UNION ALL SELECT 'submission_score', CAST(s_score AS VARCHAR), sum(pos_flag)::DOUBLE / count(*),
       sum(neg_flag)::DOUBLE / count(*) FROM flagged GROUP BY s_score"""
)

TIMELINE_POINTS_SQL_PART = "strftime(date, '%Y-%m-%d')"

CHART_POINTS_SQL = (
    _SCORED
    + ", d AS ("
    + _shares("date")
    + "), s AS ("
    + _shares("state", "WHERE state <> 'not_state'")
    + "), cs AS ("
    + _shares("c_score")
    + "), ss AS ("
    + _shares("s_score")
    + """),
m AS (
  SELECT r.name, s.pos_prob / 0.3 AS p, s.neg_prob / 0.3 AS n, abs(s.pos_prob - s.neg_prob) / 0.3 AS g
  FROM state_regions r LEFT JOIN s ON r.name = s.state
  WHERE r.name NOT IN ('District of Columbia', 'Puerto Rico'))
SELECT 'timeline' AS chart, strftime(date, '%Y-%m-%d') AS key, 'positive' AS series, pos_prob AS value
FROM d WHERE date <> DATE '2018-12-31'
UNION ALL SELECT 'timeline', strftime(date, '%Y-%m-%d'), 'negative', neg_prob FROM d WHERE date <> DATE '2018-12-31'
UNION ALL SELECT 'state_map', name, 'positive', p FROM m
UNION ALL SELECT 'state_map', name, 'negative', n FROM m
UNION ALL SELECT 'state_map', name, 'gap', g FROM m
UNION ALL SELECT 'comment_score', CAST(c_score AS VARCHAR), 'positive', pos_prob FROM cs
UNION ALL SELECT 'comment_score', CAST(c_score AS VARCHAR), 'negative', neg_prob FROM cs
UNION ALL SELECT 'submission_score', CAST(s_score AS VARCHAR), 'positive', pos_prob FROM ss
UNION ALL SELECT 'submission_score', CAST(s_score AS VARCHAR), 'negative', neg_prob FROM ss"""
)

STAND_IN_AUC_SQL = (
    "WITH "
    + _VOCABULARY
    + """,
lab_rows2 AS (SELECT row_number() OVER () AS rid, positive, negative, features FROM lab_feat),
lab_terms2 AS (SELECT rid, unnest(features) AS term FROM lab_rows2),
lab_score AS (
  SELECT t.rid, sum(coalesce(w.w_pos, 0)) AS sp, sum(coalesce(w.w_neg, 0)) AS sn
  FROM lab_terms2 t LEFT JOIN weights w ON t.term = w.term GROUP BY t.rid),
pts AS (
  SELECT 'positive' AS target, r.positive AS label, 1.0 / (1.0 + exp(-(x.sp - 1.25))) AS score
  FROM lab_rows2 r JOIN lab_score x ON r.rid = x.rid
  UNION ALL
  SELECT 'negative', r.negative, 1.0 / (1.0 + exp(-(x.sn - 1.25)))
  FROM lab_rows2 r JOIN lab_score x ON r.rid = x.rid),
pairs AS (
  SELECT p.target, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
  FROM pts p JOIN pts n ON p.target = n.target AND p.label = 1 AND n.label = 0
  GROUP BY p.target),
counts AS (
  SELECT target, CAST(sum(label) AS BIGINT) AS n_pos, CAST(sum(1 - label) AS BIGINT) AS n_neg FROM pts GROUP BY target)
SELECT c.target, c.n_pos, c.n_neg,
  CASE WHEN c.n_pos = 0 OR c.n_neg = 0 THEN NULL ELSE coalesce(p.wins, 0)::DOUBLE / (c.n_pos * c.n_neg) END AS auc
FROM counts c LEFT JOIN pairs p USING (target)"""
)

TRAINING_FRAME_SQL = (
    "WITH " + _LABELLED.rstrip(",")
    + """
SELECT 'positive' AS target, id, positive AS label, features FROM lab_feat
UNION ALL SELECT 'negative', id, negative, features FROM lab_feat"""
)

PHRASES_SQL = _comment_text(
    """SELECT id, CASE WHEN parsed_text IS NULL THEN NULL ELSE list_transform(
  list_filter(list_transform(regexp_split_to_array(parsed_text, '(?:^| )[?.,!:;]'), lambda p: trim(p)),
              lambda p: p <> ''), lambda p: string_split(p, ' ')) END AS phrases
FROM all_feat"""
)

LATEST_SCORED_SNAPSHOTS_SQL = _SCORED + """
SELECT DISTINCT f.comment_id, f.retrieved_on, f.state, f.date, f.p_pos, f.p_neg, f.pos_flag, f.neg_flag
FROM flagged f JOIN (SELECT comment_id, max(retrieved_on) AS r FROM flagged GROUP BY comment_id) m
  ON f.comment_id = m.comment_id AND f.retrieved_on = m.r"""

REPORT_DATE_TEXT_SQL = """
SELECT DISTINCT strftime(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER), '%-m/%-d/%y') AS date_text,
       DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS date
FROM comments"""

DAY_SHARES_POS_SQL = _SCORED + "SELECT date, sum(pos_flag)::DOUBLE / count(*) AS pos_prob FROM flagged GROUP BY date"

_SCORED_LATEST = _SCORED.replace(
    "FROM comments c JOIN submissions s ON substr(c.link_id, 4) = s.id",
    "FROM (SELECT DISTINCT k.* FROM comments k JOIN (SELECT id, max(retrieved_on) AS r FROM comments GROUP BY id) m"
    " ON k.id = m.id AND k.retrieved_on = m.r) c JOIN submissions s ON substr(c.link_id, 4) = s.id",
)

LATEST_SNAPSHOT_REPORTS_SQL = ALL_REPORTS_SQL.replace(_SCORED, _SCORED_LATEST, 1)

# Chains are followed from the comments on posts downwards, so broken and circular ones are never reached.
SHARES_BY_REPLY_DEPTH_SQL = _SCORED.replace("WITH ", "WITH RECURSIVE ", 1) + """,
newest AS (
  SELECT DISTINCT c.id, c.parent_id FROM comments c
  JOIN (SELECT id, max(retrieved_on) AS retrieved_on FROM comments GROUP BY id) m USING (id, retrieved_on)),
depths AS (
  SELECT id, 0 AS depth FROM newest WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT n.id, d.depth + 1 FROM newest n JOIN depths d ON n.parent_id = 't1_' || d.id)
SELECT d.depth, count(*) AS comments, avg(f.pos_flag) AS pos_prob, avg(f.neg_flag) AS neg_prob
FROM flagged f LEFT JOIN depths d ON f.comment_id = d.id GROUP BY d.depth"""

REPLY_STANCE_PAIRS_SQL = _SCORED + """,
newest AS (
  SELECT DISTINCT f.comment_id AS id, c.parent_id,
    CASE WHEN pos_flag = 1 AND neg_flag = 1 THEN 'both' WHEN pos_flag = 1 THEN 'positive'
         WHEN neg_flag = 1 THEN 'negative' ELSE 'neither' END AS stance
  FROM flagged f JOIN (SELECT id, max(retrieved_on) AS retrieved_on FROM comments GROUP BY id) m
    ON f.comment_id = m.id AND f.retrieved_on = m.retrieved_on
  JOIN comments c ON c.id = m.id AND c.retrieved_on = m.retrieved_on),
stances(stance) AS (VALUES ('both'), ('positive'), ('negative'), ('neither')),
pairs AS (
  SELECT p.stance AS parent_stance, r.stance AS reply_stance, count(*) AS n
  FROM newest r JOIN newest p ON r.parent_id = 't1_' || p.id GROUP BY ALL),
cells AS (
  SELECT a.stance AS parent_stance, b.stance AS reply_stance, coalesce(n, 0) AS replies
  FROM stances a CROSS JOIN stances b
  LEFT JOIN pairs ON parent_stance = a.stance AND reply_stance = b.stance)
SELECT parent_stance, reply_stance, replies,
  replies / nullif(sum(replies) OVER (PARTITION BY parent_stance), 0)::DOUBLE AS share
FROM cells"""

DECISIVE_TERMS_SQL = _SCORED + """,
held AS (
  SELECT t.rid, t.term, w.w_pos, w.w_neg, x.sp - 1.25 AS mp, x.sn - 1.25 AS mn, count(*) AS n
  FROM rep_terms t JOIN weights w ON t.term = w.term JOIN rep_score x ON t.rid = x.rid GROUP BY ALL),
cases AS (
  SELECT 'positive' AS target, term, mp AS margin, mp - n * w_pos AS without, 0.2 AS threshold FROM held
  UNION ALL
  SELECT 'negative', term, mn, mn - n * w_neg, 0.25 FROM held)
SELECT target, term, count(*) AS flagged_rows,
  count(*) FILTER (1.0 / (1.0 + exp(-without)) <= threshold) AS decided_rows
FROM cases WHERE 1.0 / (1.0 + exp(-margin)) > threshold GROUP BY target, term"""

LABELLING_QUEUES_SQL = _SCORED + """,
able AS (
  SELECT DISTINCT c.id, c.body, f.p_pos, f.p_neg
  FROM flagged f JOIN (SELECT id, max(retrieved_on) AS retrieved_on FROM comments GROUP BY id) m
    ON f.comment_id = m.id AND f.retrieved_on = m.retrieved_on
  JOIN comments c ON c.id = m.id AND c.retrieved_on = m.retrieved_on
  WHERE c.body NOT IN ('', '[deleted]', '[removed]') AND c.id NOT IN (SELECT Input_id FROM labeled_data)),
both_targets AS (
  SELECT 'positive' AS target, id, body, p_pos AS probability, abs(p_pos - 0.2) AS distance FROM able
  UNION ALL
  SELECT 'negative', id, body, p_neg, abs(p_neg - 0.25) FROM able)
SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY distance, id) AS INTEGER) AS rank,
  id AS comment_id, body, probability
FROM both_targets QUALIFY rank <= 1000"""

THRESHOLD_TRADEOFFS_SQL = STAND_IN_AUC_SQL.partition("pairs AS (")[0] + """
steps AS (SELECT CAST(i / 100.0 AS DECIMAL(3, 2)) AS threshold FROM range(101) t(i)),
sums AS (
  SELECT p.target, s.threshold, count(*) FILTER (p.score > CAST(s.threshold AS DOUBLE)) AS flagged,
    count(*) FILTER (p.score > CAST(s.threshold AS DOUBLE) AND label = 1) AS hits, sum(label) AS ones
  FROM pts p CROSS JOIN steps s GROUP BY ALL)
SELECT target, threshold, flagged, hits, hits / nullif(flagged, 0)::DOUBLE AS precision,
  hits / nullif(ones, 0)::DOUBLE AS recall
FROM sums"""

_WILSON = """
  CASE WHEN {p} = 0 THEN 0 ELSE ({p} + 3.8416 / (2 * n) - 1.96 * sqrt({p} * (1 - {p}) / n + 3.8416 / (4 * n * n)))
    / (1 + 3.8416 / n) END AS {name}_low,
  CASE WHEN {p} = 1 THEN 1 ELSE ({p} + 3.8416 / (2 * n) + 1.96 * sqrt({p} * (1 - {p}) / n + 3.8416 / (4 * n * n)))
    / (1 + 3.8416 / n) END AS {name}_high"""

STATE_SHARES_BY_AUTHOR_SQL = _SCORED + f""",
voices AS (
  SELECT state, author, count(*) AS k, avg(pos_flag) AS p, avg(neg_flag) AS q
  FROM flagged WHERE state <> 'not_state' AND author <> '[deleted]' GROUP BY state, author),
states AS (
  SELECT state, CAST(sum(k) AS BIGINT) AS comments, count(*) AS authors, count(*)::DOUBLE AS n, avg(p) AS p, avg(q) AS q
  FROM voices GROUP BY state)
SELECT state, comments, authors, p AS pos_share, {_WILSON.format(p="p", name="pos")},
  q AS neg_share, {_WILSON.format(p="q", name="neg")}
FROM states"""

WEEKLY_OPINION_SHIFT_SQL = _SCORED + """,
cases AS (
  SELECT 'positive' AS target, CAST(date_trunc('week', date) AS DATE) AS week, author, pos_flag AS flag FROM flagged
  UNION ALL
  SELECT 'negative', CAST(date_trunc('week', date) AS DATE), author, neg_flag FROM flagged),
voices AS (SELECT target, week, author, avg(flag) AS own FROM cases WHERE author <> '[deleted]' GROUP BY ALL),
returning_voices AS (
  SELECT n.target, n.week, count(*) AS people, avg(b.own) AS earlier, avg(n.own) AS now_share
  FROM voices n JOIN voices b ON n.target = b.target AND n.author = b.author AND n.week = b.week + 7 GROUP BY ALL),
weeks AS (SELECT target, week, count(*) AS comments, avg(flag) AS share FROM cases GROUP BY ALL)
SELECT target, week, comments, share, coalesce(people, 0) AS returning_authors,
  earlier AS returning_before, now_share AS returning_now
FROM weeks LEFT JOIN returning_voices USING (target, week)"""

DAILY_SURGING_TERMS_SQL = "WITH " + _text_ctes(
    """(SELECT DISTINCT c.id, c.body, DATE '1970-01-01' + CAST(floor(c.created_utc / 86400) AS INTEGER) AS date
   FROM comments c JOIN (SELECT id, max(retrieved_on) AS retrieved_on FROM comments GROUP BY id) m USING (id, retrieved_on)
   WHERE c.body NOT IN ('[deleted]', '[removed]'))""", "day") + """,
day_terms AS (SELECT DISTINCT id, date, unnest(features) AS term FROM day_feat),
held AS (SELECT date, term, count(*) AS comments FROM day_terms WHERE term <> '' GROUP BY ALL),
days AS (SELECT date, count(*) AS n FROM day_feat GROUP BY date),
spans AS (
  SELECT d.date, d.n, CAST(sum(b.n) AS BIGINT) AS n_before
  FROM days d JOIN days b ON b.date BETWEEN d.date - 7 AND d.date - 1 GROUP BY d.date, d.n),
earlier AS (
  SELECT h.date, h.term, sum(b.comments) AS comments
  FROM held h JOIN held b ON h.term = b.term AND b.date BETWEEN h.date - 7 AND h.date - 1 GROUP BY ALL),
judged AS (
  SELECT h.date, h.term, h.comments, s.n * (coalesce(e.comments, 0)::DOUBLE / s.n_before) AS expected
  FROM held h JOIN spans s USING (date) LEFT JOIN earlier e USING (date, term)),
surges AS (SELECT *, round((comments - expected) / sqrt(expected + 1), 6) AS surge FROM judged)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY surge DESC, term) AS INTEGER) AS rank,
  term, comments, expected, surge
FROM surges QUALIFY rank <= 20"""

# A post's text stands where a comment's body would.
POST_AND_COMMENT_STANCE_SQL = _SCORED + "," + _text_ctes(
    """(SELECT id, title || ' ' || CASE WHEN selftext IS NULL OR selftext IN ('[deleted]', '[removed]') THEN '' ELSE selftext END
     AS body FROM submissions)""", "post") + """,
post_terms AS (SELECT id, unnest(features) AS term FROM post_feat),
post_score AS (
  SELECT id, 1.0 / (1.0 + exp(1.25 - sum(coalesce(w_pos, 0)))) AS p_pos, 1.0 / (1.0 + exp(1.25 - sum(coalesce(w_neg, 0)))) AS p_neg
  FROM post_terms LEFT JOIN weights USING (term) GROUP BY id),
replies AS (
  SELECT submission_id AS id, count(*) AS comments, avg(pos_flag) AS pos, avg(neg_flag) AS neg FROM flagged GROUP BY submission_id)
SELECT id AS submission_id, p_pos, p_neg, CAST(p_pos > 0.2 AS INTEGER) AS pos_flag, CAST(p_neg > 0.25 AS INTEGER) AS neg_flag,
  coalesce(comments, 0) AS comments, pos AS comments_pos_prob, neg AS comments_neg_prob
FROM post_score LEFT JOIN replies USING (id)"""
