"""DuckDB statements of what the table queries return, used to test them.

Each constant is plain SQL over the tables registered as views under their
names (``gram_lines``, ``term_lines``, ``saved_counts``, ...).  They restate
the rules directly -- keys before the first tab, acceptance by single-space
piece counts, md5-based folds, strict number formats -- so that the Spark
plans can be checked against an independent formulation.  DuckDB upper-cases
``ß`` to ``ẞ`` and leaves ``ﬁ`` alone, where Java and Spark give ``SS`` and
``FI``; the term statements spell those two out.
"""

# Distinct accepted landed records with their seed-42 fold.
ACCEPTED = """
recs AS (
  SELECT DISTINCT shard, record_id, split_part(line, chr(9), 1) AS ngram
  FROM gram_lines WHERE line IS NOT NULL),
acc AS (
  SELECT shard, record_id, ngram,
         CASE WHEN substr(md5('42:' || shard || ':' || record_id), 1, 1) >= '8' THEN 1 ELSE 0 END AS fold
  FROM recs
  WHERE length(rtrim(ngram, ' ')) - length(replace(rtrim(ngram, ' '), ' ', '')) >= 2)"""

COUNTS = ACCEPTED + """,
counts AS (
  SELECT ngram, count(*) FILTER (WHERE fold = 0)::BIGINT AS r0,
         count(*) FILTER (WHERE fold = 1)::BIGINT AS r1
  FROM acc GROUP BY ngram)"""

# Class statistics and scores of the corpus model.
MODEL = COUNTS + """,
s0 AS (SELECT r0, count(*)::BIGINT AS nr0, sum(r1)::BIGINT AS tr01 FROM counts GROUP BY r0),
s1 AS (SELECT r1, count(*)::BIGINT AS nr1, sum(r0)::BIGINT AS tr10 FROM counts GROUP BY r1),
total AS (SELECT coalesce(sum(r0 + r1), 0)::BIGINT AS n FROM counts),
wide AS (SELECT * FROM counts JOIN s0 USING (r0) JOIN s1 USING (r1) CROSS JOIN total),
model AS (
  SELECT ngram, (tr01::DOUBLE + tr10::DOUBLE) / (n::DOUBLE * (nr0::DOUBLE + nr1::DOUBLE)) AS probability
  FROM wide),
keyed AS (
  SELECT split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
         split_part(ngram, ' ', 3) AS w3, probability
  FROM model),
pairs AS (SELECT context, w3, max(probability) AS probability FROM keyed GROUP BY context, w3)"""

FOLD_COUNTS = "WITH " + COUNTS + "\nSELECT ngram, r0, r1 FROM counts"

UNPIVOT_FOLDS = "WITH " + COUNTS + """
SELECT ngram, 0::INTEGER AS fold, r0 AS r, r1 AS r_other FROM counts
UNION ALL SELECT ngram, 1::INTEGER, r1, r0 FROM counts"""

CLASS_STATS = "WITH " + COUNTS + """
SELECT 0::INTEGER AS fold, r0 AS r, count(*)::BIGINT AS n_r, sum(r1)::BIGINT AS t_r FROM counts GROUP BY r0
UNION ALL SELECT 1::INTEGER, r1, count(*)::BIGINT, sum(r0)::BIGINT FROM counts GROUP BY r1"""

COUNT_OF_COUNTS = "SELECT fold, r, n_r FROM (" + CLASS_STATS + ")"

HELD_OUT_TOTALS = "SELECT fold, r, t_r FROM (" + CLASS_STATS + ")"

CLASS_MEMBERS = "SELECT fold, r, ngram FROM (" + UNPIVOT_FOLDS + ")"

TAG_STATS = "WITH " + MODEL + """
SELECT ngram, 'NR0' AS tag, nr0 AS value FROM wide
UNION ALL SELECT ngram, 'NR1', nr1 FROM wide
UNION ALL SELECT ngram, 'TR01', tr01 FROM wide
UNION ALL SELECT ngram, 'TR10', tr10 FROM wide"""

DELETED_ESTIMATE = "WITH " + MODEL + "\nSELECT ngram, probability FROM model"

CORPUS_TOTAL = "WITH " + ACCEPTED + "\nSELECT count(*)::BIGINT AS n FROM acc"

FOLD_SIZES = "WITH " + COUNTS + """,
f AS (SELECT 0 AS fold, sum(r0) AS records, count(*) FILTER (WHERE r0 > 0) AS trigrams FROM counts
      UNION ALL SELECT 1, sum(r1), count(*) FILTER (WHERE r1 > 0) FROM counts)
SELECT fold::INTEGER AS fold, coalesce(records, 0)::BIGINT AS records, trigrams::BIGINT AS trigrams,
       coalesce(records, 0)::DOUBLE / (SELECT sum(records) FROM f)::DOUBLE AS share
FROM f"""

DISTINCT_TRIGRAM_COUNT = "WITH " + COUNTS + """
SELECT count(*)::BIGINT AS v, count(*) FILTER (WHERE r0 > 0)::BIGINT AS v_fold0,
       count(*) FILTER (WHERE r1 > 0)::BIGINT AS v_fold1,
       count(*) FILTER (WHERE r0 > 0 AND r1 > 0)::BIGINT AS v_both
FROM counts"""

EXTRACT_NGRAMS = """
SELECT shard, record_id, split_part(line, chr(9), 1) AS ngram FROM gram_lines WHERE line IS NOT NULL"""

FILTER_TRIGRAMS = """
WITH k AS (SELECT shard, record_id, split_part(line, chr(9), 1) AS ngram FROM gram_lines WHERE line IS NOT NULL),
c AS (SELECT *, CASE WHEN rtrim(ngram, ' ') = '' THEN 0
                     ELSE length(rtrim(ngram, ' ')) - length(replace(rtrim(ngram, ' '), ' ', '')) + 1 END AS n_tokens
      FROM k)
SELECT shard, record_id, ngram, n_tokens::INTEGER AS n_tokens FROM c WHERE n_tokens >= 3"""

ASSIGN_FOLDS = "WITH " + ACCEPTED + "\nSELECT shard, record_id, ngram, fold::INTEGER AS fold FROM acc"

WEIGHTED_FOLD_COUNTS = """
WITH recs AS (
  SELECT DISTINCT shard, record_id, line, split_part(line, chr(9), 1) AS ngram
  FROM gram_lines WHERE line IS NOT NULL),
w AS (
  SELECT ngram, TRY_CAST(string_split(line, chr(9))[3] AS BIGINT) AS weight,
         regexp_full_match(coalesce(string_split(line, chr(9))[3], ''), '[+-]?[0-9]+') AS ok,
         CASE WHEN substr(md5('42:' || shard || ':' || record_id), 1, 1) >= '8' THEN 1 ELSE 0 END AS fold
  FROM recs
  WHERE length(rtrim(ngram, ' ')) - length(replace(rtrim(ngram, ' '), ' ', '')) >= 2)
SELECT ngram, coalesce(sum(weight) FILTER (WHERE fold = 0), 0)::BIGINT AS r0,
       coalesce(sum(weight) FILTER (WHERE fold = 1), 0)::BIGINT AS r1,
       sum(weight)::BIGINT AS n
FROM w WHERE ok AND weight IS NOT NULL GROUP BY ngram"""

SAMPLED_FOLD_COUNTS = "WITH " + ACCEPTED + """
SELECT ngram, count(*) FILTER (WHERE fold = 0)::BIGINT AS r0, count(*) FILTER (WHERE fold = 1)::BIGINT AS r1
FROM acc WHERE substr(md5('sample:' || shard || ':' || record_id), 1, 1) = '0' GROUP BY ngram"""

CONTEXT_STATS = "WITH " + ACCEPTED + """,
p AS (SELECT split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
             split_part(ngram, ' ', 3) AS w3, count(*) AS n
      FROM acc GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY context ORDER BY n DESC, w3) AS rk FROM p)
SELECT context, sum(n)::BIGINT AS records, count(*)::BIGINT AS continuations,
       max(w3) FILTER (WHERE rk = 1) AS top_w3
FROM r GROUP BY context"""

CONTEXT_SHARD_PLAN = """
WITH cs AS (""" + CONTEXT_STATS + """)
SELECT context, continuations,
       (coalesce(sum(continuations) OVER (ORDER BY context ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        // 1000)::BIGINT AS shard
FROM cs"""

HEAVY_HITTER_TRIGRAMS = "WITH " + COUNTS + """
SELECT ngram, (r0 + r1)::BIGINT AS count_estimate FROM counts
WHERE (r0 + r1)::DOUBLE >= 0.001 * (SELECT sum(r0 + r1) FROM counts)::DOUBLE"""


MULTI_SEED_MODEL = """
WITH recs AS (
  SELECT DISTINCT shard, record_id, split_part(line, chr(9), 1) AS ngram
  FROM gram_lines WHERE line IS NOT NULL),
acc AS (SELECT * FROM recs
        WHERE length(rtrim(ngram, ' ')) - length(replace(rtrim(ngram, ' '), ' ', '')) >= 2),
seeds AS (SELECT unnest([1, 2, 3, 4, 5]) AS seed),
folded AS (
  SELECT seed, ngram,
         CASE WHEN substr(md5(seed || ':' || shard || ':' || record_id), 1, 1) >= '8' THEN 1 ELSE 0 END AS fold
  FROM acc CROSS JOIN seeds),
counts AS (SELECT seed, ngram, count(*) FILTER (WHERE fold = 0) AS r0, count(*) FILTER (WHERE fold = 1) AS r1
           FROM folded GROUP BY seed, ngram),
s0 AS (SELECT seed, r0, count(*) AS nr0, sum(r1) AS tr01 FROM counts GROUP BY seed, r0),
s1 AS (SELECT seed, r1, count(*) AS nr1, sum(r0) AS tr10 FROM counts GROUP BY seed, r1),
total AS (SELECT seed, sum(r0 + r1) AS n FROM counts GROUP BY seed),
scored AS (
  SELECT ngram, (tr01::DOUBLE + tr10::DOUBLE) / (n::DOUBLE * (nr0::DOUBLE + nr1::DOUBLE)) AS p
  FROM counts JOIN s0 USING (seed, r0) JOIN s1 USING (seed, r1) JOIN total USING (seed))
SELECT ngram, avg(p) AS mean_p, min(p) AS min_p, max(p) AS max_p, stddev_pop(p) AS sd_p
FROM scored GROUP BY ngram"""

_TRAIN_TEST = """
WITH recs AS (
  SELECT DISTINCT shard, record_id, split_part(line, chr(9), 1) AS ngram
  FROM gram_lines WHERE line IS NOT NULL),
acc AS (SELECT *, substr(md5('test:' || shard || ':' || record_id), 1, 1) IN ('0', '1') AS test,
               CASE WHEN substr(md5('42:' || shard || ':' || record_id), 1, 1) >= '8' THEN 1 ELSE 0 END AS fold
        FROM recs
        WHERE length(rtrim(ngram, ' ')) - length(replace(rtrim(ngram, ' '), ' ', '')) >= 2),
counts AS (SELECT ngram, count(*) FILTER (WHERE fold = 0) AS r0, count(*) FILTER (WHERE fold = 1) AS r1
           FROM acc WHERE NOT test GROUP BY ngram),
s0 AS (SELECT r0, count(*) AS nr0, sum(r1) AS tr01 FROM counts GROUP BY r0),
s1 AS (SELECT r1, count(*) AS nr1, sum(r0) AS tr10 FROM counts GROUP BY r1),
total AS (SELECT sum(r0 + r1) AS n FROM counts),
model AS (
  SELECT ngram, (tr01::DOUBLE + tr10::DOUBLE) / (n::DOUBLE * (nr0::DOUBLE + nr1::DOUBLE)) AS probability
  FROM counts JOIN s0 USING (r0) JOIN s1 USING (r1) CROSS JOIN total),
tests AS (SELECT ngram FROM acc WHERE test)"""

NEXT_WORD_ACCURACY = _TRAIN_TEST + """,
keyed AS (SELECT split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
                 split_part(ngram, ' ', 3) AS w3, probability FROM model),
ranked AS (SELECT *, row_number() OVER (PARTITION BY context ORDER BY probability DESC, w3) AS rk FROM keyed),
pred AS (SELECT context, w3 AS pred FROM ranked WHERE rk = 1),
t AS (SELECT split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
             split_part(ngram, ' ', 3) AS w3 FROM tests),
j AS (SELECT * FROM t LEFT JOIN pred USING (context))
SELECT count(*)::BIGINT AS test_records,
       count(*) FILTER (WHERE pred IS NOT NULL)::BIGINT AS covered,
       count(*) FILTER (WHERE pred = w3)::BIGINT AS correct,
       CASE WHEN count(*) FILTER (WHERE pred IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE pred = w3))::DOUBLE / (count(*) FILTER (WHERE pred IS NOT NULL))::DOUBLE
       END AS accuracy
FROM j"""

HELD_OUT_LOG_LIKELIHOOD = _TRAIN_TEST + """,
j AS (SELECT tests.ngram, model.probability FROM tests LEFT JOIN model USING (ngram))
SELECT count(*)::BIGINT AS test_records,
       count(*) FILTER (WHERE probability > 0)::BIGINT AS scored,
       avg(log2(probability)) FILTER (WHERE probability > 0) AS mean_log2_p
FROM j"""

DEDUPE_GRAM_RECORDS = "SELECT DISTINCT shard, record_id, line, landed_at FROM gram_lines"

INGEST_GRAM_RECORDS = """
WITH d AS (SELECT DISTINCT shard, record_id, line, landed_at FROM gram_lines),
f AS (SELECT *, string_split(line, chr(9)) AS parts, split_part(line, chr(9), 1) AS key FROM d)
SELECT shard, record_id, CASE WHEN line IS NULL THEN NULL ELSE key END AS ngram,
       CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS year,
       CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS BIGINT) END AS match_count,
       CASE WHEN regexp_full_match(parts[4], '[+-]?[0-9]+') THEN TRY_CAST(parts[4] AS BIGINT) END AS page_count,
       CASE WHEN regexp_full_match(parts[5], '[+-]?[0-9]+') THEN TRY_CAST(parts[5] AS BIGINT) END AS volume_count,
       CASE WHEN line IS NULL THEN 0 ELSE greatest(len(parts) - 5, 0) END::INTEGER AS extra_fields,
       coalesce(length(rtrim(key, ' ')) - length(replace(rtrim(key, ' '), ' ', '')) >= 2, false) AS is_trigram,
       landed_at
FROM f"""

QUARANTINE_GRAM_RECORDS = """
WITH d AS (SELECT DISTINCT shard, record_id, line FROM gram_lines),
k AS (SELECT *, split_part(line, chr(9), 1) AS key FROM d)
SELECT shard, record_id, line,
       CASE WHEN line IS NULL THEN 'null_line' ELSE 'short_ngram' END AS reason
FROM k
WHERE line IS NULL OR length(rtrim(key, ' ')) - length(replace(rtrim(key, ' '), ' ', '')) < 2"""

INGEST_REPORT = """
WITH r AS (
  SELECT shard, record_id, count(*) AS copies, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
         max(CASE WHEN line IS NOT NULL AND length(rtrim(split_part(line, chr(9), 1), ' '))
                       - length(replace(rtrim(split_part(line, chr(9), 1), ' '), ' ', '')) >= 2
                  THEN 1 ELSE 0 END) AS ok
  FROM gram_lines GROUP BY shard, record_id)
SELECT shard, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS records,
       (sum(copies) - count(*))::BIGINT AS repeats, sum(ok)::BIGINT AS accepted,
       (count(*) - sum(ok))::BIGINT AS rejected, min(first_landed) AS first_landed, max(last_landed) AS last_landed
FROM r GROUP BY shard"""

EXPORT_COUNTS_TSV = "WITH " + COUNTS + "\nSELECT ngram || chr(9) || r0 || chr(9) || r1 AS line FROM counts"

# The corpus model cut to three pieces, numbered in lookup order.
SORT_MODEL = "WITH " + MODEL + """
SELECT row_number() OVER (ORDER BY context, probability DESC, w3)::BIGINT AS position,
       context || ' ' || w3 AS ngram, context, w3, probability
FROM keyed"""

MODEL_ROW_RANK = "WITH " + MODEL + """
SELECT context || ' ' || w3 AS ngram, context, w3, probability,
       rank() OVER (PARTITION BY context ORDER BY probability DESC, w3)::BIGINT AS rank,
       count(*) OVER (PARTITION BY context)::BIGINT AS n_in_context
FROM keyed"""

CONTEXT_TOP_K = "WITH " + MODEL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY context ORDER BY probability DESC, w3) AS rank FROM pairs)
SELECT context, rank::INTEGER AS rank, w3, probability FROM r WHERE rank <= 3"""

NORMALIZED_NEXT_WORD = "WITH " + MODEL + """,
s AS (SELECT context, sum(probability) AS total FROM pairs GROUP BY context)
SELECT context, w3, probability, CASE WHEN total > 0 THEN probability / total END AS p
FROM pairs JOIN s USING (context)"""

NEXT_WORD_ENTROPY = "WITH " + MODEL + """,
s AS (SELECT context, sum(probability) AS total FROM pairs GROUP BY context),
c AS (SELECT context, CASE WHEN total > 0 THEN probability / total END AS p FROM pairs JOIN s USING (context))
SELECT context, count(*)::BIGINT AS continuations,
       CASE WHEN count(p) > 0 THEN sum(CASE WHEN p > 0 THEN -p * log2(p) ELSE 0.0 END) END AS entropy_bits,
       max(p) AS top_p
FROM c GROUP BY context"""

NEXT_WORD_LOOKUP = "WITH " + MODEL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY context ORDER BY probability DESC, w3) AS rank FROM pairs)
SELECT request_id, rank::INTEGER AS rank, w3, probability
FROM lookup_requests JOIN r USING (context)
WHERE rank <= coalesce(k, 10)"""

LOOKUP_REQUEST_STATS = "WITH " + MODEL + """,
ctx AS (SELECT DISTINCT context FROM keyed),
q AS (SELECT CAST(timezone('UTC', asked_at) AS DATE) AS day, context,
             context IN (SELECT context FROM ctx) AS known FROM lookup_requests),
c AS (SELECT day, context, count(*) AS n FROM q WHERE context IS NOT NULL GROUP BY day, context),
top AS (SELECT day, context AS top_context,
               row_number() OVER (PARTITION BY day ORDER BY n DESC, context) AS rk FROM c)
SELECT day, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE known)::BIGINT AS matched,
       count(*) FILTER (WHERE context IS NULL)::BIGINT AS null_context,
       (SELECT top_context FROM top WHERE top.day = q.day AND rk = 1) AS top_context
FROM q GROUP BY day"""

DOCUMENT_TRIGRAM_MODEL = """
WITH toks AS (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS w1, generate_subscripts(w, 1) AS pos FROM toks),
grams AS (
  SELECT doc_id, pos, w1 || ' ' || lead(w1, 1) OVER d || ' ' || lead(w1, 2) OVER d AS ngram,
         w1 || ' ' || lead(w1, 1) OVER d AS context, lead(w1, 2) OVER d AS w3
  FROM words WINDOW d AS (PARTITION BY doc_id ORDER BY pos)),
folded AS (
  SELECT ngram, context, w3, (substr(md5('42:' || doc_id || ':' || pos), 1, 1) >= '8')::INT AS fold
  FROM grams WHERE ngram IS NOT NULL),
counts AS (
  SELECT ngram, any_value(context) AS context, any_value(w3) AS w3,
         sum(1 - fold)::BIGINT AS r0, sum(fold)::BIGINT AS r1 FROM folded GROUP BY ngram),
s0 AS (SELECT r0, count(*) AS nr0, sum(r1)::BIGINT AS tr01 FROM counts GROUP BY r0),
s1 AS (SELECT r1, count(*) AS nr1, sum(r0)::BIGINT AS tr10 FROM counts GROUP BY r1),
total AS (SELECT sum(r0 + r1)::BIGINT AS n FROM counts),
model AS (
  SELECT ngram, context, w3,
         (tr01::DOUBLE + tr10::DOUBLE) / (n::DOUBLE * (nr0::DOUBLE + nr1::DOUBLE)) AS probability
  FROM counts JOIN s0 USING (r0) JOIN s1 USING (r1) CROSS JOIN total)
SELECT ngram, context, w3, probability,
       row_number() OVER (PARTITION BY context ORDER BY probability DESC, w3)::BIGINT AS rank
FROM model"""

HELD_OUT_PERPLEXITY_BY_LANGUAGE = """
WITH toks AS (SELECT doc_id, lang, regexp_extract_all(text, '[^ \t\n\r\f]+') AS w FROM documents),
words AS (SELECT doc_id, lang, unnest(w) AS w1, generate_subscripts(w, 1) AS pos FROM toks),
grams AS (
  SELECT doc_id, lang, pos, w1 || ' ' || lead(w1, 1) OVER d || ' ' || lead(w1, 2) OVER d AS ngram
  FROM words WINDOW d AS (PARTITION BY doc_id ORDER BY pos)),
g AS (SELECT *, substr(md5('test:' || doc_id || ':' || pos), 1, 1) IN ('0', '1') AS test,
             (substr(md5('42:' || doc_id || ':' || pos), 1, 1) >= '8')::INT AS fold
      FROM grams WHERE ngram IS NOT NULL),
counts AS (SELECT ngram, sum(1 - fold)::BIGINT AS r0, sum(fold)::BIGINT AS r1 FROM g WHERE NOT test GROUP BY ngram),
s0 AS (SELECT r0, count(*) AS nr0, sum(r1) AS tr01 FROM counts GROUP BY r0),
s1 AS (SELECT r1, count(*) AS nr1, sum(r0) AS tr10 FROM counts GROUP BY r1),
total AS (SELECT sum(r0 + r1) AS n FROM counts),
model AS (
  SELECT ngram, (tr01::DOUBLE + tr10::DOUBLE) / (n::DOUBLE * (nr0::DOUBLE + nr1::DOUBLE)) AS probability
  FROM counts JOIN s0 USING (r0) JOIN s1 USING (r1) CROSS JOIN total),
j AS (SELECT g.lang, model.probability FROM g LEFT JOIN model USING (ngram) WHERE g.test)
SELECT lang, count(*)::BIGINT AS test_records, count(*) FILTER (WHERE probability > 0)::BIGINT AS scored,
       avg(log2(probability)) FILTER (WHERE probability > 0) AS mean_log2_p,
       pow(2.0, -avg(log2(probability)) FILTER (WHERE probability > 0)) AS perplexity
FROM j GROUP BY lang"""

TRIGRAMS_FROM_DOCUMENTS = """
WITH toks AS (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS w1, generate_subscripts(w, 1) AS pos FROM toks),
grams AS (
  SELECT doc_id, pos, w1 || ' ' || lead(w1, 1) OVER d || ' ' || lead(w1, 2) OVER d AS ngram
  FROM words WINDOW d AS (PARTITION BY doc_id ORDER BY pos))
SELECT doc_id, pos::INTEGER AS pos, ngram FROM grams WHERE ngram IS NOT NULL"""

# Comma terms: split on commas (trailing empty pieces dropped), full upper-casing, trim U+0000-U+0020.
_TERM = (
    "regexp_replace(upper(replace(replace(x, 'ß', 'SS'), 'ﬁ', 'FI')), "
    "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
)
_PIECES = (
    "CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"
)

EXPLODE_TERMS = f"""
WITH p AS (SELECT line_no, {_PIECES} AS pieces FROM term_lines),
e AS (SELECT line_no, unnest(pieces) AS x, generate_subscripts(pieces, 1) - 1 AS pos FROM p)
SELECT line_no, pos::INTEGER AS pos, {_TERM} AS term FROM e"""

TERM_COUNTS = f"""
WITH p AS (SELECT unnest({_PIECES}) AS x FROM term_lines)
SELECT {_TERM} AS term, count(*)::BIGINT AS n FROM p GROUP BY 1"""

TERM_COUNTS_BY_SOURCE = f"""
WITH p AS (SELECT source, unnest({_PIECES}) AS x FROM term_lines),
c AS (SELECT source, {_TERM} AS term, count(*) AS n FROM p GROUP BY 1, 2)
SELECT source, term, n::BIGINT AS n, n::DOUBLE / (sum(n) OVER (PARTITION BY source))::DOUBLE AS share FROM c"""

EXPLODE_TAIL_TOKENS = """
WITH t AS (SELECT line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM term_lines),
e AS (SELECT line_no, unnest(toks) AS term, generate_subscripts(toks, 1) AS pos FROM t)
SELECT line_no, pos::INTEGER AS pos, term FROM e WHERE pos >= 2"""

TAIL_TOKEN_COUNTS = """
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM term_lines)
SELECT x AS term, count(*)::BIGINT AS n FROM (SELECT unnest(toks[2:]) AS x FROM t) GROUP BY 1"""

DOCUMENT_TERM_COUNTS = f"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
p AS (SELECT unnest({_PIECES}) AS x FROM l)
SELECT {_TERM} AS term, count(*)::BIGINT AS n FROM p GROUP BY 1"""

DOCUMENT_TAIL_TOKEN_COUNTS = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM l)
SELECT x AS term, count(*)::BIGINT AS n FROM (SELECT unnest(toks[2:]) AS x FROM t) GROUP BY 1"""

TAIL_TOKEN_COUNT_JOB = """
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM gram_lines WHERE line IS NOT NULL),
c AS (SELECT x AS term, count(*)::BIGINT AS n FROM (SELECT unnest(toks[2:]) AS x FROM t) GROUP BY 1)
SELECT term, n, substr(term, 1, 1) AS initial FROM c"""

WRITE_BY_INITIAL = "WITH j AS (" + TAIL_TOKEN_COUNT_JOB + """)
SELECT initial, row_number() OVER (PARTITION BY initial ORDER BY term)::BIGINT AS position, term, n FROM j"""

RECORD_FIELD_TOKENS = """
WITH d AS (SELECT DISTINCT shard, record_id, line FROM gram_lines WHERE line IS NOT NULL),
t AS (SELECT shard, record_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM d),
e AS (SELECT shard, record_id, unnest(toks[2:]) AS term FROM t)
SELECT term, count(*)::BIGINT AS n, count(DISTINCT (shard, record_id))::BIGINT AS records FROM e GROUP BY term"""

INCREMENTAL_FOLD_COUNTS = """
WITH d AS (
  SELECT shard, record_id, any_value(split_part(line, chr(9), 1)) AS ngram,
         min(CAST(timezone('UTC', landed_at) AS DATE)) AS day
  FROM gram_lines WHERE line IS NOT NULL GROUP BY shard, record_id),
acc AS (
  SELECT *, CASE WHEN substr(md5('42:' || shard || ':' || record_id), 1, 1) >= '8' THEN 1 ELSE 0 END AS fold
  FROM d WHERE length(rtrim(ngram, ' ')) - length(replace(rtrim(ngram, ' '), ' ', '')) >= 2)
SELECT ngram, count(*) FILTER (WHERE fold = 0)::BIGINT AS r0, count(*) FILTER (WHERE fold = 1)::BIGINT AS r1,
       max(day) AS last_day
FROM acc GROUP BY ngram"""

STREAM_CORPUS_TOTAL = "WITH " + ACCEPTED + """
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE fold = 0)::BIGINT AS n0,
       count(*) FILTER (WHERE fold = 1)::BIGINT AS n1 FROM acc"""

HOURLY_LANDING = """
WITH r AS (SELECT shard, record_id, min(landed_at) AS landed_at, count(*) AS copies
           FROM gram_lines GROUP BY shard, record_id),
l AS (SELECT *, lag(landed_at) OVER (PARTITION BY shard ORDER BY record_id) AS prev FROM r)
SELECT shard, date_trunc('hour', timezone('UTC', landed_at)) AS hour, sum(copies)::BIGINT AS rows,
       count(*)::BIGINT AS records,
       coalesce(sum(copies) FILTER (WHERE landed_at > prev + INTERVAL 1 HOUR), 0)::BIGINT AS late
FROM l GROUP BY 1, 2"""

# ------------------------------------------------------------------ saved runs

_LONG = "CASE WHEN regexp_full_match(parts[{i}], '[+-]?[0-9]+') THEN TRY_CAST(parts[{i}] AS BIGINT) END"
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_DOUBLE = (
    "CASE WHEN regexp_full_match(parts[{i}], "
    "'[ \\t\\n\\r\\f\\v]*[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \\t\\n\\r\\f\\v]*') "
    "THEN TRY_CAST(trim(parts[{i}], " + _WS + ") AS DOUBLE) END"
)
_TOTAL = (
    "CASE WHEN regexp_full_match(trim(text, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+') "
    "THEN TRY_CAST(trim(text, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END"
)

PARSED_COUNTS = f"""
pc AS (SELECT run_id, file, line_no, line, string_split(line, chr(9)) AS parts FROM saved_counts),
c AS (SELECT run_id, file, line_no, line, parts[1] AS ngram, {_LONG.format(i=2)} AS r0, {_LONG.format(i=3)} AS r1
      FROM pc),
bad_c AS (SELECT DISTINCT run_id FROM c WHERE r0 IS NULL OR r1 IS NULL),
good_c AS (SELECT * FROM c WHERE run_id NOT IN (SELECT run_id FROM bad_c))"""

PARSED_TAGS = f"""
pt AS (SELECT run_id, file, line_no, line, string_split(line, chr(9)) AS parts FROM saved_tags),
t AS (SELECT run_id, file, line_no, line, parts[1] AS ngram, {_LONG.format(i=2)} AS value, parts[3] AS tag FROM pt),
bad_t AS (SELECT DISTINCT run_id FROM t WHERE value IS NULL OR tag IS NULL),
ok_t AS (SELECT * FROM t WHERE value IS NOT NULL AND tag IS NOT NULL)"""

PARSED_SCORES = f"""
ps AS (SELECT run_id, file, line_no, line, string_split(line, chr(9)) AS parts FROM saved_scores),
s AS (SELECT run_id, file, line_no, line, parts[1] AS ngram, {_DOUBLE.format(i=2)} AS probability FROM ps),
bad_s AS (SELECT DISTINCT run_id FROM s WHERE probability IS NULL),
good_s AS (SELECT * FROM s WHERE run_id NOT IN (SELECT run_id FROM bad_s))"""

TOTALS = f"""
tot AS (SELECT run_id, {_TOTAL} AS n FROM saved_totals)"""

READ_SAVED_COUNTS = "WITH " + PARSED_COUNTS + "\nSELECT run_id, file, line_no, ngram, r0, r1 FROM good_c"

READ_SAVED_TAGS = "WITH " + PARSED_TAGS + """
SELECT run_id, file, line_no, ngram, value, tag FROM t WHERE run_id NOT IN (SELECT run_id FROM bad_t)"""

READ_SAVED_SCORES = "WITH " + PARSED_SCORES + "\nSELECT run_id, file, line_no, ngram, probability FROM good_s"

READ_SAVED_TOTALS = "WITH " + TOTALS + "\nSELECT run_id, n, n IS NOT NULL AS valid FROM tot"

VALIDATE_SAVED_RUNS = "WITH " + PARSED_COUNTS + "," + PARSED_TAGS + "," + PARSED_SCORES + "," + TOTALS + """,
l AS (SELECT run_id, 'counts' AS stage, line, r0 IS NOT NULL AND r1 IS NOT NULL AS ok FROM c
      UNION ALL SELECT run_id, 'tags', line, value IS NOT NULL AND tag IS NOT NULL FROM t
      UNION ALL SELECT run_id, 'scores', line, probability IS NOT NULL FROM s),
v AS (SELECT run_id FROM saved_totals
      WHERE regexp_full_match(trim(text, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+'))
SELECT run_id, stage, count(*)::BIGINT AS lines, count(*) FILTER (WHERE NOT ok)::BIGINT AS bad_lines,
       (count(*) - count(DISTINCT line))::BIGINT AS repeated_lines,
       run_id IN (SELECT run_id FROM v) AS has_total,
       count(*) FILTER (WHERE NOT ok) = 0 AND run_id IN (SELECT run_id FROM v) AS usable
FROM l GROUP BY run_id, stage"""

UNION_STATS = "WITH " + PARSED_TAGS + """
SELECT run_id, ngram, value, tag FROM ok_t WHERE tag IN ('NR0', 'NR1')
UNION ALL
SELECT run_id, ngram, value, CASE tag WHEN 'TR0' THEN 'TR01' WHEN 'TR1' THEN 'TR10' ELSE tag END
FROM ok_t WHERE tag IN ('TR01', 'TR10', 'TR0', 'TR1')"""

ASSEMBLE_STATS = """
WITH u AS (""" + UNION_STATS + """)
SELECT run_id, ngram,
       max(value) FILTER (WHERE tag = 'NR0') AS nr0, max(value) FILTER (WHERE tag = 'NR1') AS nr1,
       max(value) FILTER (WHERE tag = 'TR01') AS tr01, max(value) FILTER (WHERE tag = 'TR10') AS tr10
FROM u GROUP BY run_id, ngram"""

REQUIRE_COMPLETE = """
WITH w AS (""" + ASSEMBLE_STATS + """),
m AS (SELECT run_id, ngram,
             list_filter([CASE WHEN nr0 IS NULL THEN 'NR0' END, CASE WHEN nr1 IS NULL THEN 'NR1' END,
                          CASE WHEN tr01 IS NULL THEN 'TR01' END, CASE WHEN tr10 IS NULL THEN 'TR10' END],
                         lambda x: x IS NOT NULL) AS missing
      FROM w)
SELECT run_id, ngram, missing FROM m WHERE len(missing) > 0"""

ATTACH_TOTAL = "WITH " + TOTALS + """,
w AS (""" + ASSEMBLE_STATS + """)
SELECT run_id, ngram, nr0, nr1, tr01, tr10, n FROM w JOIN tot USING (run_id) WHERE n IS NOT NULL"""

SPLIT_CONTEXT = "WITH " + PARSED_SCORES + """
SELECT run_id, file, line_no, split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
       split_part(ngram, ' ', 3) AS w3, probability
FROM s
WHERE probability IS NOT NULL
  AND length(rtrim(ngram, ' ')) - length(replace(rtrim(ngram, ' '), ' ', '')) >= 2"""

RUN_WIDE = "WITH " + PARSED_COUNTS + """,
s0 AS (SELECT run_id, r0, count(*) AS nr0, sum(r1)::BIGINT AS tr01 FROM good_c GROUP BY run_id, r0),
s1 AS (SELECT run_id, r1, count(*) AS nr1, sum(r0)::BIGINT AS tr10 FROM good_c GROUP BY run_id, r1),
w AS (SELECT * FROM good_c JOIN s0 USING (run_id, r0) JOIN s1 USING (run_id, r1)),
tags AS (SELECT run_id, ngram, 'NR0' AS tag, nr0 AS value FROM w
         UNION ALL SELECT run_id, ngram, 'NR1', nr1 FROM w
         UNION ALL SELECT run_id, ngram, 'TR01', tr01 FROM w
         UNION ALL SELECT run_id, ngram, 'TR10', tr10 FROM w)"""

TAG_CLASS_STATS_JOB = RUN_WIDE + """
SELECT run_id, ngram, tag, max(value)::BIGINT AS value FROM tags GROUP BY run_id, ngram, tag"""

NR_TAGS_JOB = RUN_WIDE + """
SELECT run_id, ngram, tag, max(value)::BIGINT AS value FROM tags WHERE tag LIKE 'NR%' GROUP BY run_id, ngram, tag"""

TR_TAGS_JOB = RUN_WIDE + """
SELECT run_id, ngram, tag, max(value)::BIGINT AS value FROM tags WHERE tag LIKE 'TR%' GROUP BY run_id, ngram, tag"""

SCORE_SAVED_TAGS_JOB = "WITH " + PARSED_TAGS + "," + TOTALS + """,
q AS (SELECT run_id, ngram, value, CASE tag WHEN 'TR0' THEN 'TR01' WHEN 'TR1' THEN 'TR10' ELSE tag END AS tag FROM t),
bad_lines AS (SELECT DISTINCT run_id FROM q
              WHERE value IS NULL OR tag IS NULL OR tag NOT IN ('NR0', 'NR1', 'TR01', 'TR10')),
w AS (SELECT run_id, ngram,
             min(value) FILTER (WHERE tag = 'NR0') AS nr0, max(value) FILTER (WHERE tag = 'NR0') AS nr0_hi,
             min(value) FILTER (WHERE tag = 'NR1') AS nr1, max(value) FILTER (WHERE tag = 'NR1') AS nr1_hi,
             min(value) FILTER (WHERE tag = 'TR01') AS tr01, max(value) FILTER (WHERE tag = 'TR01') AS tr01_hi,
             min(value) FILTER (WHERE tag = 'TR10') AS tr10, max(value) FILTER (WHERE tag = 'TR10') AS tr10_hi
      FROM q WHERE run_id NOT IN (SELECT run_id FROM bad_lines) GROUP BY run_id, ngram),
bad_ngrams AS (SELECT DISTINCT run_id FROM w
               WHERE nr0 IS NULL OR nr1 IS NULL OR tr01 IS NULL OR tr10 IS NULL
                  OR nr0 <> nr0_hi OR nr1 <> nr1_hi OR tr01 <> tr01_hi OR tr10 <> tr10_hi)
SELECT run_id, ngram, (tr01::DOUBLE + tr10::DOUBLE) / (n::DOUBLE * (nr0::DOUBLE + nr1::DOUBLE)) AS probability
FROM w JOIN tot USING (run_id)
WHERE n IS NOT NULL AND run_id NOT IN (SELECT run_id FROM bad_ngrams)"""

SORT_SAVED_SCORES_JOB = "WITH " + PARSED_SCORES + """,
k AS (SELECT run_id, split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
             split_part(ngram, ' ', 3) AS w3, probability
      FROM good_s WHERE length(rtrim(ngram, ' ')) - length(replace(rtrim(ngram, ' '), ' ', '')) >= 2)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY context, probability DESC, w3)::BIGINT AS position,
       context || ' ' || w3 AS ngram, context, w3, probability
FROM k"""

MODEL_FROM_SAVED_COUNTS = "WITH " + PARSED_COUNTS + "," + TOTALS + """,
s0 AS (SELECT run_id, r0, count(*) AS nr0, sum(r1) AS tr01 FROM good_c GROUP BY run_id, r0),
s1 AS (SELECT run_id, r1, count(*) AS nr1, sum(r0) AS tr10 FROM good_c GROUP BY run_id, r1),
m AS (SELECT run_id, ngram,
             (tr01::DOUBLE + tr10::DOUBLE) / (n::DOUBLE * (nr0::DOUBLE + nr1::DOUBLE)) AS probability
      FROM good_c JOIN s0 USING (run_id, r0) JOIN s1 USING (run_id, r1) JOIN tot USING (run_id)
      WHERE n IS NOT NULL),
k AS (SELECT run_id, split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
             split_part(ngram, ' ', 3) AS w3, probability
      FROM m WHERE length(rtrim(ngram, ' ')) - length(replace(rtrim(ngram, ' '), ' ', '')) >= 2)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY context, probability DESC, w3)::BIGINT AS position,
       context, w3, probability
FROM k"""

MERGE_SAVED_COUNTS = "WITH " + PARSED_COUNTS + """
SELECT ngram, sum(r0)::BIGINT AS r0, sum(r1)::BIGINT AS r1, count(DISTINCT run_id)::BIGINT AS runs
FROM good_c GROUP BY ngram"""

UPSERT_LATEST_SCORES = "WITH " + PARSED_SCORES + """,
per_run AS (SELECT run_id, ngram,
                   coalesce(max(probability) FILTER (WHERE NOT isnan(probability)), max(probability)) AS probability
            FROM good_s GROUP BY run_id, ngram)
SELECT ngram, arg_max(probability, run_id) AS probability, max(run_id) AS run_id FROM per_run GROUP BY ngram"""

TOTALS_FROM_COUNTS = "WITH " + PARSED_COUNTS + "," + TOTALS + """,
d AS (SELECT run_id, bool_and(r0 IS NOT NULL AND r1 IS NOT NULL) AS readable, sum(r0 + r1) AS s FROM c GROUP BY run_id)
SELECT run_id, readable, CASE WHEN readable THEN s END::BIGINT AS derived_n, tot.n AS saved_n,
       coalesce(CASE WHEN readable THEN s END = tot.n, false) AS agrees
FROM d LEFT JOIN tot USING (run_id)"""

COMPARE_RUN_SCORES = "WITH " + PARSED_SCORES + """,
ids AS (SELECT DISTINCT run_id FROM saved_scores ORDER BY run_id DESC LIMIT 2),
o AS (SELECT ngram, max(probability) AS p FROM good_s WHERE run_id = (SELECT min(run_id) FROM ids) GROUP BY ngram),
nw AS (SELECT ngram, max(probability) AS p FROM good_s WHERE run_id = (SELECT max(run_id) FROM ids) GROUP BY ngram)
SELECT ngram, o.p AS old_p, nw.p AS new_p,
       CASE WHEN o.ngram IS NULL THEN 'added' WHEN nw.ngram IS NULL THEN 'removed'
            WHEN o.p = nw.p OR (isnan(o.p) AND isnan(nw.p)) THEN 'same' ELSE 'changed' END AS change
FROM o FULL OUTER JOIN nw USING (ngram)"""

# Records held out from training, and the model of the rest.
TRAIN_TEST = """
recs AS (
  SELECT DISTINCT shard, record_id, split_part(line, chr(9), 1) AS ngram
  FROM gram_lines WHERE line IS NOT NULL),
split AS (
  SELECT *, substr(md5('test:' || shard || ':' || record_id), 1, 1) IN ('0', '1') AS test,
         substr(md5('42:' || shard || ':' || record_id), 1, 1) >= '8' AS fold
  FROM recs
  WHERE length(rtrim(ngram, ' ')) - length(replace(rtrim(ngram, ' '), ' ', '')) >= 2),
counts AS (
  SELECT ngram, count(*) FILTER (WHERE NOT fold)::BIGINT AS r0, count(*) FILTER (WHERE fold)::BIGINT AS r1
  FROM split WHERE NOT test GROUP BY ngram),
s0 AS (SELECT r0, count(*) AS nr0, sum(r1) AS tr01 FROM counts GROUP BY r0),
s1 AS (SELECT r1, count(*) AS nr1, sum(r0) AS tr10 FROM counts GROUP BY r1),
model AS (
  SELECT ngram, r0 + r1 AS n,
         (tr01::DOUBLE + tr10::DOUBLE) / ((SELECT sum(r0 + r1) FROM counts)::DOUBLE * (nr0::DOUBLE + nr1::DOUBLE)) AS p
  FROM counts JOIN s0 USING (r0) JOIN s1 USING (r1))"""

SMOOTHING_CALIBRATION = "WITH " + TRAIN_TEST + """,
tests AS (SELECT ngram, count(*) AS t FROM split WHERE test GROUP BY ngram)
SELECT coalesce(n, 0)::BIGINT AS n, count(*)::BIGINT AS ngrams, coalesce(sum(p), 0.0) AS predicted,
       coalesce(sum(t), 0)::DOUBLE / (SELECT sum(t) FROM tests)::DOUBLE AS observed
FROM model FULL JOIN tests USING (ngram) GROUP BY 1"""

PERPLEXITY_BY_SOURCE = "WITH " + TRAIN_TEST + """,
t AS (SELECT shard, count(*) AS test_records, count(*) FILTER (WHERE p > 0) AS scored,
             avg(log2(p)) FILTER (WHERE p > 0) AS m
      FROM split LEFT JOIN model USING (ngram) WHERE test GROUP BY shard)
SELECT shard, coalesce(test_records, 0)::BIGINT AS test_records, coalesce(scored, 0)::BIGINT AS scored,
       m AS mean_log2_p, pow(2, -m) AS perplexity
FROM (SELECT DISTINCT shard FROM gram_lines) LEFT JOIN t USING (shard)"""

COMPLETE_PHRASES = "WITH RECURSIVE " + MODEL + """,
best AS (SELECT context, w3 FROM (
  SELECT *, row_number() OVER (PARTITION BY context ORDER BY probability DESC, w3) AS rk FROM pairs) WHERE rk = 1),
walk AS (
  SELECT DISTINCT context AS start, context AS here, context AS phrase, 0 AS added
  FROM lookup_requests WHERE context IS NOT NULL
  UNION ALL
  SELECT start, split_part(here, ' ', 2) || ' ' || w3, phrase || ' ' || w3, added + 1
  FROM walk JOIN best ON best.context = here WHERE added < 5)
SELECT request_id, arg_max(phrase, added) AS phrase, max(added)::INTEGER AS added
FROM lookup_requests JOIN walk ON context = start GROUP BY request_id"""

# Accepted records with their year and match count where these are plain numbers.
MATCHES = """
recs AS (SELECT DISTINCT shard, record_id, line, split_part(line, chr(9), 1) AS ngram FROM gram_lines WHERE line IS NOT NULL),
used AS (
  SELECT ngram, CASE WHEN regexp_full_match(string_split(line, chr(9))[2], '[0-9]+')
                     THEN TRY_CAST(string_split(line, chr(9))[2] AS BIGINT) END AS year,
         CASE WHEN regexp_full_match(string_split(line, chr(9))[3], '[0-9]+')
              THEN TRY_CAST(string_split(line, chr(9))[3] AS BIGINT) END AS matches
  FROM recs
  WHERE length(rtrim(ngram, ' ')) - length(replace(rtrim(ngram, ' '), ' ', '')) >= 2)"""

USAGE_BY_DECADE = "WITH " + MATCHES + """,
d AS (SELECT ngram, year - year % 10 AS decade, sum(matches)::BIGINT AS occurrences
      FROM used WHERE year IS NOT NULL AND matches IS NOT NULL GROUP BY 1, 2)
SELECT ngram, decade, occurrences,
       occurrences::DOUBLE / nullif(sum(occurrences) OVER (PARTITION BY decade), 0)::DOUBLE AS share
FROM d"""

FIND_COLLOCATIONS = "WITH " + MATCHES + """,
pairs AS (SELECT split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2, sum(matches)::DOUBLE AS o
          FROM used WHERE matches IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(o) OVER (PARTITION BY w1) AS r, sum(o) OVER (PARTITION BY w2) AS c, sum(o) OVER () AS n FROM pairs),
cells AS (SELECT w1, w2, o AS pair, r * c / n AS expected, unnest([
            {'o': o, 'e': r * c / n}, {'o': r - o, 'e': r * (n - c) / n},
            {'o': c - o, 'e': (n - r) * c / n}, {'o': n - r - c + o, 'e': (n - r) * (n - c) / n}]) AS x
          FROM t WHERE n > 0)
SELECT w1, w2, any_value(pair)::BIGINT AS occurrences, any_value(expected) AS expected,
       2 * sum(CASE WHEN x.o > 0 THEN x.o * ln(x.o / x.e) ELSE 0 END) AS g2
FROM cells GROUP BY w1, w2
HAVING any_value(pair) > any_value(expected) AND 2 * sum(CASE WHEN x.o > 0 THEN x.o * ln(x.o / x.e) ELSE 0 END) >= 10.83"""

BACKOFF = ACCEPTED + """,
abw AS (SELECT split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS ab, split_part(ngram, ' ', 2) AS b,
               split_part(ngram, ' ', 3) AS w, count(*)::DOUBLE AS c
        FROM acc GROUP BY 1, 2, 3),
bw AS (SELECT b, w, count(*)::DOUBLE AS c FROM abw GROUP BY b, w),
one AS (SELECT w, count(*)::DOUBLE / (SELECT count(*) FROM bw)::DOUBLE AS p FROM bw GROUP BY w),
d AS (SELECT (SELECT coalesce(nullif(count(*) FILTER (WHERE c = 1), 0)::DOUBLE
                              / (count(*) FILTER (WHERE c = 1) + 2 * count(*) FILTER (WHERE c = 2)), 0.5) FROM abw) AS d3,
             (SELECT coalesce(nullif(count(*) FILTER (WHERE c = 1), 0)::DOUBLE
                              / (count(*) FILTER (WHERE c = 1) + 2 * count(*) FILTER (WHERE c = 2)), 0.5) FROM bw) AS d2),
two AS (SELECT b, w, d2 * k / s AS backoff, (c - d2) / s + d2 * k / s * one.p AS p
        FROM (SELECT *, sum(c) OVER (PARTITION BY b) AS s, count(*) OVER (PARTITION BY b) AS k FROM bw)
        JOIN one USING (w) CROSS JOIN d),
three AS (SELECT ab, w, d3 * k / s AS backoff, (c - d3) / s + d3 * k / s * two.p AS p
          FROM (SELECT *, sum(c) OVER (PARTITION BY ab) AS s, count(*) OVER (PARTITION BY ab) AS k FROM abw)
          JOIN two USING (b, w) CROSS JOIN d),
backoff_model AS (
  SELECT 3 AS n, ab AS context, w AS word, p, backoff FROM three
  UNION ALL SELECT 2, b, w, p, backoff FROM two
  UNION ALL SELECT 1, '', w, p, NULL FROM one)"""

BACKOFF_LANGUAGE_MODEL = "WITH " + BACKOFF + "\nSELECT n::INTEGER AS n, context, word, p, backoff FROM backoff_model"

SCORE_TEXT_LINES = "WITH " + BACKOFF + """,
toks AS (SELECT line_no, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM term_lines),
pos AS (SELECT line_no, unnest(t) AS w, generate_subscripts(t, 1) AS i FROM toks),
g AS (SELECT line_no, w, lag(w) OVER l AS b, lag(w, 2) OVER l || ' ' || lag(w) OVER l AS ab
      FROM pos WINDOW l AS (PARTITION BY line_no ORDER BY i)),
x2 AS (SELECT b, any_value(backoff) AS k2 FROM two GROUP BY b),
x3 AS (SELECT ab, any_value(backoff) AS k3 FROM three GROUP BY ab),
s AS (SELECT g.line_no, coalesce(three.p, coalesce(k3, 1) * coalesce(two.p, coalesce(k2, 1) * one.p)) AS p
      FROM g LEFT JOIN one ON one.w = g.w
      LEFT JOIN two ON two.b = g.b AND two.w = g.w LEFT JOIN x2 ON x2.b = g.b
      LEFT JOIN three ON three.ab = g.ab AND three.w = g.w LEFT JOIN x3 ON x3.ab = g.ab),
per AS (SELECT line_no, count(*) AS tokens, count(*) FILTER (WHERE p IS NULL) AS unknown, coalesce(sum(log2(p)), 0) AS l
        FROM s GROUP BY line_no)
SELECT line_no, coalesce(tokens, 0)::INTEGER AS tokens, coalesce(unknown, 0)::INTEGER AS unknown, coalesce(l, 0.0) AS log2_p,
       CASE WHEN tokens > unknown THEN pow(2, -l / (tokens - unknown)) END AS perplexity
FROM term_lines LEFT JOIN per USING (line_no)"""
