"""DuckDB SQL stating what each query returns, used to test the Spark plans.

Each constant is one self-contained SELECT over the input tables registered
as views under their own names (``feed_lines``, ``tsv_lines``,
``result_lines``, ``store_cells``, ``lookup_requests``). They restate the
query rules in another engine and are not used by the Spark jobs.
"""

from __future__ import annotations

# Parsed feed lines: line_id and the five fields, for lines that begin with a
# JSON object. A value with text after its object is cut at the shortest prefix
# ending in '}' that is a valid JSON document. The last occurrence of a key wins.
PARSED_FEED = r"""
SELECT f.line_id,
       CASE WHEN json_valid(f.value) AND json_type(f.value) = 'OBJECT' THEN f.value
            ELSE (SELECT substr(f.value, 1, min(p))
                  FROM range(1, length(f.value) + 1) r(p)
                  WHERE substr(f.value, p::BIGINT, 1) = '}'
                    AND json_valid(substr(f.value, 1, p::BIGINT))
                    AND json_type(substr(f.value, 1, p::BIGINT)) = 'OBJECT')
       END AS doc
FROM feed_lines f
WHERE ltrim(f.value, chr(32) || chr(9) || chr(10) || chr(13)) LIKE '{%'
"""

FIELD_ENTRIES = rf"""
SELECT d.line_id, e.key, e.type, e.value AS jv, e.id
FROM ({PARSED_FEED}) d, json_each(d.doc) e
WHERE d.doc IS NOT NULL
  AND e.key IN ('category', 'date', 'authors', 'headline', 'short_description')
"""

PARSE_FEED_LINES = rf"""
WITH docs AS ({PARSED_FEED}),
entries AS ({FIELD_ENTRIES}),
last_entries AS (
  SELECT line_id, key, arg_max(
    CASE WHEN type = 'VARCHAR' THEN json_extract_string(jv, '$')
         WHEN type = 'NULL' THEN 'null'
         WHEN type IN ('ARRAY', 'OBJECT') THEN ''
         ELSE CAST(jv AS VARCHAR) END, id) AS text
  FROM entries GROUP BY line_id, key
)
SELECT d.line_id,
       max(text) FILTER (WHERE key = 'category') AS category,
       max(text) FILTER (WHERE key = 'date') AS date,
       max(text) FILTER (WHERE key = 'authors') AS authors,
       max(text) FILTER (WHERE key = 'headline') AS headline,
       max(text) FILTER (WHERE key = 'short_description') AS short_description
FROM docs d LEFT JOIN last_entries l ON d.line_id = l.line_id
WHERE d.doc IS NOT NULL
GROUP BY d.line_id
"""

CLEAN_ARTICLES = rf"""
SELECT * FROM ({PARSE_FEED_LINES}) p
WHERE category IS NOT NULL AND date IS NOT NULL AND authors IS NOT NULL
  AND headline IS NOT NULL AND short_description IS NOT NULL
  AND category <> '' AND date <> '' AND headline <> ''
"""

# ---- summaries over cleaned articles ---------------------------------------------

RAW_CATEGORY_COUNTS = rf"""
SELECT category, count(*) AS article_count
FROM ({PARSE_FEED_LINES}) p WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_COUNTS = rf"""
SELECT category, count(*) AS article_count FROM ({CLEAN_ARTICLES}) a GROUP BY category
"""

YEARLY_COUNTS = rf"""
SELECT substring(date, 1, 4) AS year, count(*) AS news_count FROM ({CLEAN_ARTICLES}) a GROUP BY 1
"""

AVG_HEADLINE_LEN = rf"""
SELECT avg(length(headline)) AS avg_headline_len FROM ({CLEAN_ARTICLES}) a
"""

# Headline length in UTF-16 code units: code points plus one per character outside the BMP.
UTF16_LEN = r"(length(headline) + len(regexp_extract_all(headline, '[\x{10000}-\x{10FFFF}]')))"

AUTHOR_STATS = rf"""
SELECT authors AS author, count(*) AS article_count, CAST(sum({UTF16_LEN}) AS BIGINT) AS total_headline_len
FROM ({CLEAN_ARTICLES}) a
WHERE authors <> '' AND headline <> '' AND short_description <> ''
GROUP BY authors
"""

AUTHOR_INFLUENCE = rf"""
SELECT author,
       CAST(article_count AS DOUBLE) * ((CAST(total_headline_len AS DOUBLE) / CAST(article_count AS DOUBLE)) / 100.0)
         AS influence_score
FROM ({AUTHOR_STATS}) s
"""

TOP_AUTHORS_BY_INFLUENCE = rf"""
SELECT CAST(row_number() OVER (ORDER BY influence_score DESC, author ASC) AS INTEGER) AS rank, author, influence_score
FROM ({AUTHOR_INFLUENCE}) i
"""

CATEGORY_STATS = rf"""
SELECT category, count(category) AS article_count, avg(length(headline)) AS avg_headline_len
FROM ({CLEAN_ARTICLES}) a GROUP BY category
"""

HOT_CATEGORIES = rf"""
SELECT category, article_count, avg_headline_len,
       (CAST(article_count AS DOUBLE) * avg_headline_len) / 100.0 AS hot_score
FROM ({CATEGORY_STATS}) s
ORDER BY hot_score DESC NULLS LAST, category ASC
"""

TOP_AUTHORS = rf"""
SELECT CAST(row_number() OVER (ORDER BY article_count DESC, author ASC) AS INTEGER) AS rank, author, article_count
FROM (SELECT authors AS author, count(*) AS article_count FROM ({CLEAN_ARTICLES}) a
      WHERE authors <> '' GROUP BY authors) c
ORDER BY article_count DESC, author ASC
LIMIT 10
"""

HEADLINE_LENGTH_HISTOGRAM = rf"""
SELECT CAST(length(headline) AS INTEGER) AS headline_len, count(*) AS article_count
FROM ({CLEAN_ARTICLES}) a GROUP BY 1
"""

CATEGORY_YEAR_COUNTS = rf"""
SELECT category, substring(date, 1, 4) AS year, count(*) AS article_count
FROM ({CLEAN_ARTICLES}) a GROUP BY 1, 2
"""

CATEGORY_SHARE_BY_YEAR = rf"""
SELECT year, category, article_count,
       CAST(article_count AS DOUBLE) / CAST(sum(article_count) OVER (PARTITION BY year) AS DOUBLE) AS share
FROM ({CATEGORY_YEAR_COUNTS}) c
"""

CATEGORY_RANK_BY_YEAR = rf"""
SELECT year, category, article_count,
       CAST(rank() OVER (PARTITION BY year ORDER BY article_count DESC) AS INTEGER) AS rank
FROM ({CATEGORY_YEAR_COUNTS}) c
"""

HOT_CATEGORIES_BY_YEAR = rf"""
SELECT year, category, article_count, avg_headline_len,
       (CAST(article_count AS DOUBLE) * avg_headline_len) / 100.0 AS hot_score
FROM (SELECT substring(date, 1, 4) AS year, category, count(*) AS article_count,
             avg(length(headline)) AS avg_headline_len
      FROM ({CLEAN_ARTICLES}) a GROUP BY 1, 2) s
"""

AUTHOR_YEARLY_ACTIVITY = rf"""
SELECT authors AS author, substring(date, 1, 4) AS year, count(*) AS article_count
FROM ({CLEAN_ARTICLES}) a WHERE authors <> '' GROUP BY 1, 2
"""

AUTHOR_CATEGORY_COUNTS = rf"""
SELECT author, category, article_count,
       CAST(article_count AS DOUBLE) / CAST(sum(article_count) OVER (PARTITION BY author) AS DOUBLE) AS share
FROM (SELECT authors AS author, category, count(*) AS article_count
      FROM ({CLEAN_ARTICLES}) a WHERE authors <> '' GROUP BY 1, 2) c
"""

# The calendar date in the first ten characters of the date text, when valid yyyy-MM-dd.
ISO_DATE = r"""(CASE WHEN regexp_full_match(substring(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(try_strptime(substring(date, 1, 10), '%Y-%m-%d') AS DATE) END)"""

AUTHOR_FIRST_LAST_DATES = rf"""
SELECT authors AS author, count(*) AS article_count, count(d) AS dated_count,
       min(d) AS first_date, max(d) AS last_date
FROM (SELECT authors, {ISO_DATE} AS d FROM ({CLEAN_ARTICLES}) a WHERE authors <> '') x
GROUP BY authors
"""

DUPLICATE_ARTICLES = rf"""
SELECT category, date, authors, headline, short_description, count(*) AS copies, min(line_id) AS first_line_id
FROM ({CLEAN_ARTICLES}) a
GROUP BY category, date, authors, headline, short_description
HAVING count(*) >= 2
"""

# Whitespace folded by byline normalisation: ASCII and Unicode space characters.
SPACE_CLASS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

BYLINE_VARIANTS = rf"""
SELECT normalized_byline, count(*) AS variant_count, CAST(sum(n) AS BIGINT) AS article_count
FROM (SELECT authors, count(*) AS n,
             trim(regexp_replace(lower(nfc_normalize(authors)), '{SPACE_CLASS}', ' ', 'g')) AS normalized_byline
      FROM ({CLEAN_ARTICLES}) a WHERE authors <> '' GROUP BY authors) b
GROUP BY normalized_byline
HAVING count(*) >= 2
"""

# ---- line outcomes -----------------------------------------------------------------

FEED_OUTCOMES = rf"""
SELECT f.line_id, f.feed_file, f.line_no, f.value,
       CASE WHEN p.line_id IS NULL THEN 'invalid'
            WHEN p.category IS NULL OR p.date IS NULL OR p.authors IS NULL OR p.headline IS NULL
                 OR p.short_description IS NULL THEN 'missing_field'
            WHEN p.category = '' OR p.date = '' OR p.headline = '' THEN 'empty_field'
            ELSE 'ok' END AS outcome
FROM feed_lines f LEFT JOIN ({PARSE_FEED_LINES}) p ON f.line_id = p.line_id
"""

FEED_QUALITY_REPORT = rf"""
SELECT feed_file, outcome, count(*) AS line_count FROM ({FEED_OUTCOMES}) o GROUP BY 1, 2
"""

QUARANTINE_FEED_LINES = rf"""
SELECT line_id, feed_file, line_no, outcome, value FROM ({FEED_OUTCOMES}) o WHERE outcome <> 'ok'
"""

LATE_ARRIVALS = rf"""
SELECT line_id, category, article_date, received_at AT TIME ZONE 'UTC' AS received_at,
       CAST(floor(epoch_us(received_at) / 86400000000) - (article_date - DATE '1970-01-01') AS INTEGER) AS lag_days
FROM (SELECT a.line_id, a.category, {ISO_DATE} AS article_date, f.received_at
      FROM ({CLEAN_ARTICLES}) a JOIN feed_lines f ON a.line_id = f.line_id) x
WHERE article_date IS NOT NULL
  AND epoch_us(received_at) > epoch_us(CAST(article_date AS TIMESTAMP)) + 7 * 86400000000
"""

# ---- the legacy TSV export -------------------------------------------------------------

STRICT_FIELDS = r"""string_split(regexp_replace(value, '\t+$', ''), chr(9))"""

READ_TSV_EXPORT_STRICT = rf"""
SELECT line_id, f[1] AS category, f[2] AS date, f[3] AS authors, f[4] AS headline, f[5] AS short_description
FROM (SELECT line_id, {STRICT_FIELDS} AS f FROM tsv_lines) t
WHERE len(f) = 5
"""

AUDIT_TSV_EXPORT = rf"""
SELECT export_file,
       CAST(CASE WHEN regexp_replace(value, '\t+$', '') = '' THEN 0 ELSE len({STRICT_FIELDS}) END AS INTEGER) AS field_count,
       count(*) AS line_count
FROM tsv_lines GROUP BY 1, 2
"""

LEGACY_TSV_AUTHOR_INFLUENCE = rf"""
SELECT author,
       CAST(n AS DOUBLE) * ((CAST(total AS DOUBLE) / CAST(n AS DOUBLE)) / 100.0) AS influence_score
FROM (SELECT authors AS author, count(*) AS n, sum({UTF16_LEN}) AS total
      FROM ({READ_TSV_EXPORT_STRICT}) s WHERE authors <> '' AND headline <> '' GROUP BY authors) g
"""

LEGACY_TSV_HOT_CATEGORIES = r"""
SELECT category, article_count, avg_headline_len,
       (CAST(article_count AS DOUBLE) * avg_headline_len) / 100.0 AS hot_score
FROM (SELECT nullif(f[1], '') AS category, count(nullif(f[1], '')) AS article_count,
             avg(length(nullif(f[4], ''))) AS avg_headline_len
      FROM (SELECT string_split(value, chr(9)) AS f FROM tsv_lines) t
      GROUP BY 1) g
"""

# ---- exports ---------------------------------------------------------------------------

EXPORT_CLEANED_TSV = rf"""
SELECT line_id,
       concat_ws(chr(9), translate(category, chr(9) || chr(13) || chr(10), '   '),
                 translate(date, chr(9) || chr(13) || chr(10), '   '),
                 translate(authors, chr(9) || chr(13) || chr(10), '   '),
                 translate(headline, chr(9) || chr(13) || chr(10), '   '),
                 translate(short_description, chr(9) || chr(13) || chr(10), '   ')) AS line
FROM ({CLEAN_ARTICLES}) a
"""

EXPORT_YEARLY_COUNTS_TEXT = rf"""
SELECT year, coalesce(year, '\N') || chr(9) || CAST(news_count AS VARCHAR) AS line FROM ({YEARLY_COUNTS}) y
"""

# Doubles in these exports lie in [1e-3, 1e7), where DuckDB's text form equals the JVM's.
EXPORT_AUTHOR_SCORES_TEXT = rf"""
SELECT author,
       '(' || translate(author, chr(9) || chr(13) || chr(10), '   ') || ',' || CAST(influence_score AS VARCHAR) || ')' AS line
FROM ({AUTHOR_INFLUENCE}) i
"""

EXPORT_HOT_CATEGORIES_TSV = rf"""
SELECT category,
       concat_ws(chr(9), translate(category, chr(9) || chr(13) || chr(10), '   '),
                 CAST(article_count AS VARCHAR),
                 coalesce(CAST(avg_headline_len AS VARCHAR), ''),
                 coalesce(CAST(hot_score AS VARCHAR), '')) AS line
FROM ({HOT_CATEGORIES}) h
"""

# ---- headline tokens and hashed TF-IDF ------------------------------------------------

WS = r"[\t\n\x{0b}\x{0c}\r ]"

TOKENS_EXPR = rf"""(CASE WHEN regexp_replace(lower(headline), '{WS}+$', '') = '' THEN CAST([] AS VARCHAR[])
      ELSE regexp_split_to_array(regexp_replace(lower(headline), '{WS}+$', ''), '{WS}') END)"""

HEADLINE_TOKENS = rf"""
SELECT line_id, {TOKENS_EXPR} AS tokens FROM ({CLEAN_ARTICLES}) a
"""

# Bucket of each distinct token: Murmur3 x86_32, seed 42, over the UTF-8 bytes, each
# tail byte sign-extended and mixed as a whole block; then the non-negative remainder by 2000.
TOKEN_BUCKETS = rf"""
WITH terms AS (SELECT DISTINCT unnest(tokens) AS term FROM ({HEADLINE_TOKENS}) t),
t0 AS (SELECT term, hex(encode(term)) AS hx, strlen(term) AS n FROM terms),
t1 AS (SELECT term, n, list_transform(range(0, n), lambda i: ('0x' || substr(hx, (2 * i + 1)::BIGINT, 2))::BIGINT) AS b FROM t0),
t2 AS (SELECT term, n, list_concat(
          list_transform(range(0, n // 4), lambda j: b[4*j+1] + b[4*j+2] * 256 + b[4*j+3] * 65536 + b[4*j+4] * 16777216),
          list_transform(range((n // 4) * 4, n), lambda i: CASE WHEN b[i+1] >= 128 THEN b[i+1] + 4294967040 ELSE b[i+1] END)) AS ks
       FROM t1),
t3 AS (SELECT term, n, list_transform(ks, lambda k: (((((k::HUGEINT * 3432918353) % 4294967296)::BIGINT << 15)
          | ((((k::HUGEINT * 3432918353) % 4294967296)::BIGINT) >> 17)) & 4294967295)) AS r FROM t2),
t4 AS (SELECT term, n, list_transform(r, lambda x: ((x::HUGEINT * 461845907) % 4294967296)::BIGINT) AS k1 FROM t3),
t5 AS (SELECT term, n, list_reduce(list_prepend(42::BIGINT, k1), lambda h, k:
          (((((xor(h, k) << 13) | (xor(h, k) >> 19)) & 4294967295)::HUGEINT * 5 + 3864292196) % 4294967296)::BIGINT) AS h
       FROM t4),
f1 AS (SELECT term, xor(h, n) AS h FROM t5),
f2 AS (SELECT term, ((xor(h, h >> 16)::HUGEINT * 2246822507) % 4294967296)::BIGINT AS h FROM f1),
f3 AS (SELECT term, ((xor(h, h >> 13)::HUGEINT * 3266489909) % 4294967296)::BIGINT AS h FROM f2),
f4 AS (SELECT term, xor(h, h >> 16) AS h FROM f3)
SELECT term, CAST((((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 2000) + 2000) % 2000 AS INTEGER) AS bucket
FROM f4
"""

HEADLINE_TERM_FREQUENCIES = rf"""
SELECT t.line_id, b.bucket, count(*) AS tf
FROM (SELECT line_id, unnest(tokens) AS term FROM ({HEADLINE_TOKENS}) x) t
JOIN ({TOKEN_BUCKETS}) b ON t.term = b.term
GROUP BY t.line_id, b.bucket
"""

HEADLINE_IDF = rf"""
SELECT bucket, count(*) AS doc_freq,
       ln((CAST((SELECT count(*) FROM ({HEADLINE_TOKENS}) m) AS DOUBLE) + 1) / (CAST(count(*) AS DOUBLE) + 1)) AS idf
FROM ({HEADLINE_TERM_FREQUENCIES}) tf GROUP BY bucket
"""

HEADLINE_TFIDF = rf"""
SELECT tf.line_id, tf.bucket, CAST(tf.tf AS DOUBLE) * i.idf AS tfidf
FROM ({HEADLINE_TERM_FREQUENCIES}) tf JOIN ({HEADLINE_IDF}) i ON tf.bucket = i.bucket
"""

EXPORT_HEADLINE_TFIDF = rf"""
SELECT a.line_id, a.headline, CAST(2000 AS INTEGER) AS size,
       coalesce(list(w.bucket ORDER BY w.bucket) FILTER (WHERE w.bucket IS NOT NULL), CAST([] AS INTEGER[])) AS indices,
       coalesce(list(w.tfidf ORDER BY w.bucket) FILTER (WHERE w.bucket IS NOT NULL), CAST([] AS DOUBLE[])) AS weights
FROM ({CLEAN_ARTICLES}) a LEFT JOIN ({HEADLINE_TFIDF}) w ON a.line_id = w.line_id
GROUP BY a.line_id, a.headline
"""

TOP_TERMS_BY_CATEGORY = rf"""
SELECT category, rank, term, article_count FROM (
  SELECT category, term, count(*) AS article_count,
         CAST(row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, term ASC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT line_id, category, unnest({TOKENS_EXPR}) AS term FROM ({CLEAN_ARTICLES}) a) t
  WHERE term <> ''
  GROUP BY category, term) r
WHERE rank <= 10
"""

RUN_NEWS_ANALYSES = rf"""
SELECT 'author_influence' AS output, (SELECT count(*) FROM ({AUTHOR_INFLUENCE}) x) AS row_count
UNION ALL SELECT 'hot_categories', (SELECT count(*) FROM ({CATEGORY_STATS}) x)
UNION ALL SELECT 'headline_tfidf', (SELECT count(*) FROM ({CLEAN_ARTICLES}) x)
UNION ALL SELECT 'category_counts', (SELECT count(*) FROM ({CATEGORY_COUNTS}) x)
UNION ALL SELECT 'yearly_counts', (SELECT count(*) FROM ({YEARLY_COUNTS}) x)
UNION ALL SELECT 'top_authors', (SELECT count(*) FROM ({TOP_AUTHORS}) x)
UNION ALL SELECT 'avg_headline_len', CAST(1 AS BIGINT)
"""

# ---- result files --------------------------------------------------------------------

CONTROL_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
DECIMAL_RE = r"'[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'"


def _trim(x: str) -> str:
    return CONTROL_TRIM.format(x=x)


def _decimal(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, {DECIMAL_RE}) THEN TRY_CAST({x} AS DOUBLE) END)"


def _int32(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) "
            f"BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST({x} AS BIGINT) END)")


TRIMMED_RESULT_LINES = rf"""
SELECT line_id, result_set, load_no, file_name, line_no, {_trim('value')} AS line FROM result_lines
"""

SCAN_RESULT_LINES = rf"""
SELECT * FROM ({TRIMMED_RESULT_LINES}) t WHERE line <> ''
"""

AUTHOR_SCORE_PARSE = rf"""
SELECT line_id, load_no, file_name, line_no,
       CASE WHEN reason IS NULL THEN l END AS author,
       CASE WHEN reason IS NULL THEN score END AS influence_score,
       reason AS reject_reason
FROM (SELECT *, CASE WHEN NOT is_tuple THEN 'not_tuple'
                     WHEN NOT contains(body, ',') THEN 'field_count'
                     WHEN l = '' OR r = '' THEN 'empty_field'
                     WHEN score IS NULL THEN 'bad_number' END AS reason
      FROM (SELECT *, {_decimal('r')} AS score
            FROM (SELECT *, {_trim("regexp_extract(body, '(?s)^(.*),[^,]*$', 1)")} AS l,
                            {_trim("regexp_extract(body, '(?s)^.*,([^,]*)$', 1)")} AS r
                  FROM (SELECT *, starts_with(line, '(') AND ends_with(line, ')') AS is_tuple,
                               CASE WHEN length(line) >= 2 THEN substring(line, 2, length(line) - 2) ELSE '' END AS body
                        FROM ({SCAN_RESULT_LINES}) s WHERE result_set = 'author_influence') a) b) c) d
"""

PARSE_AUTHOR_SCORE_LINES = rf"""
SELECT line_id, author, influence_score, reject_reason FROM ({AUTHOR_SCORE_PARSE}) p
"""

CATEGORY_STAT_PARSE = rf"""
SELECT line_id, load_no, file_name, line_no,
       CASE WHEN reason IS NULL THEN f[1] END AS category,
       CASE WHEN reason IS NULL THEN n END AS article_count,
       CASE WHEN reason IS NULL THEN mean END AS avg_headline_len,
       CASE WHEN reason IS NULL THEN hot END AS hot_score,
       reason AS reject_reason
FROM (SELECT *, CASE WHEN len(f) <> 4 THEN 'field_count'
                     WHEN n IS NULL OR mean IS NULL OR hot IS NULL THEN 'bad_number' END AS reason
      FROM (SELECT *, {_int32('f[2]')} AS n, {_decimal('f[3]')} AS mean, {_decimal('f[4]')} AS hot
            FROM (SELECT *, list_transform(string_split(regexp_replace(line, '\t+$', ''), chr(9)),
                                           lambda x: {_trim('x')}) AS f
                  FROM ({SCAN_RESULT_LINES}) s WHERE result_set = 'hot_categories') a) b) c
"""

PARSE_CATEGORY_STAT_LINES = rf"""
SELECT line_id, category, article_count, avg_headline_len, hot_score, reject_reason FROM ({CATEGORY_STAT_PARSE}) p
"""

YEARLY_COUNT_PARSE = rf"""
SELECT line_id, load_no, file_name, line_no,
       CASE WHEN reason IS NULL THEN f[1] END AS year,
       CASE WHEN reason IS NULL THEN n END AS news_count,
       reason AS reject_reason
FROM (SELECT *, CASE WHEN len(f) <> 2 THEN 'field_count' WHEN n IS NULL THEN 'bad_number' END AS reason
      FROM (SELECT *, {_int32('f[2]')} AS n
            FROM (SELECT *, list_transform(
                      CASE WHEN contains(line, chr(9)) THEN string_split(regexp_replace(line, '\t+$', ''), chr(9))
                           ELSE string_split(regexp_replace(line, ',+$', ''), ',') END,
                      lambda x: {_trim('x')}) AS f
                  FROM ({SCAN_RESULT_LINES}) s WHERE result_set = 'yearly_count') a) b) c
"""

PARSE_YEARLY_COUNT_LINES = rf"""
SELECT line_id, year, news_count, reject_reason FROM ({YEARLY_COUNT_PARSE}) p
"""

LOAD_HEADLINE_AVGLEN_SCALAR = rf"""
SELECT load_no, file_name, line_id, v AS avg_headline_len, CASE WHEN v IS NULL THEN 'bad_number' END AS reject_reason
FROM (SELECT load_no, file_name, line_id, {_decimal('line')} AS v,
             row_number() OVER (PARTITION BY load_no ORDER BY file_name, line_no) AS rn
      FROM ({SCAN_RESULT_LINES}) s WHERE result_set = 'headline_avglen') x
WHERE rn = 1
"""

PUBLISH_LOAD_AUDIT = rf"""
SELECT result_set, load_no, file_name, outcome, count(*) AS line_count FROM (
  SELECT t.result_set, t.load_no, t.file_name,
         CASE WHEN t.line = '' THEN 'blank'
              WHEN t.result_set = 'author_influence' THEN coalesce(a.reject_reason, 'accepted')
              WHEN t.result_set = 'hot_categories' THEN coalesce(c.reject_reason, 'accepted')
              WHEN t.result_set = 'yearly_count' THEN coalesce(y.reject_reason, 'accepted')
              WHEN t.result_set = 'headline_avglen' THEN
                   CASE WHEN h.line_id IS NULL THEN 'ignored' ELSE coalesce(h.reject_reason, 'accepted') END
              ELSE 'ignored' END AS outcome
  FROM ({TRIMMED_RESULT_LINES}) t
  LEFT JOIN ({AUTHOR_SCORE_PARSE}) a ON t.line_id = a.line_id
  LEFT JOIN ({CATEGORY_STAT_PARSE}) c ON t.line_id = c.line_id
  LEFT JOIN ({YEARLY_COUNT_PARSE}) y ON t.line_id = y.line_id
  LEFT JOIN ({LOAD_HEADLINE_AVGLEN_SCALAR}) h ON t.line_id = h.line_id) o
GROUP BY 1, 2, 3, 4
"""

# ---- the keyed store -------------------------------------------------------------------

LATEST_STORE_CELLS = r"""
SELECT table_name, row_key, column_name, value, written_at AT TIME ZONE 'UTC' AS written_at, versions
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, column_name
                                   ORDER BY written_at DESC, cell_id DESC) AS rn,
             count(*) OVER (PARTITION BY table_name, row_key, column_name) AS versions
      FROM store_cells) x
WHERE rn = 1
"""

SCAN_FIRST_KEYS = r"""
SELECT table_name, rank, row_key FROM (
  SELECT table_name, row_key, CAST(row_number() OVER (PARTITION BY table_name ORDER BY row_key) AS INTEGER) AS rank
  FROM (SELECT DISTINCT table_name, row_key FROM store_cells) k) r
WHERE rank <= 5
"""

STORED_NUMBERS = rf"""
SELECT table_name, row_key, column_name, {_decimal(_trim('value'))} AS value,
       0 AS phase, CAST(NULL AS INTEGER) AS load_no, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no
FROM ({LATEST_STORE_CELLS}) l
"""

AUTHOR_WRITES = rf"""
SELECT 'news_author_influence' AS table_name, author AS row_key, 'profile:influence_score' AS column_name,
       influence_score AS value, 1 AS phase, load_no, file_name, line_no
FROM ({AUTHOR_SCORE_PARSE}) p WHERE reject_reason IS NULL
"""

CATEGORY_WRITES = rf"""
SELECT 'news_category_hot' AS table_name, category AS row_key, c.column_name, c.value, 1 AS phase, load_no, file_name, line_no
FROM ({CATEGORY_STAT_PARSE}) p,
     (SELECT unnest([{{'column_name': 'stats:article_count', 'value': CAST(p.article_count AS DOUBLE)}},
                     {{'column_name': 'stats:avg_headline_len', 'value': p.avg_headline_len}},
                     {{'column_name': 'stats:hot_score', 'value': p.hot_score}}], recursive := true)) c
WHERE reject_reason IS NULL
"""

YEARLY_WRITES = rf"""
SELECT 'news_yearly_stats' AS table_name, year AS row_key, 'metrics:news_count' AS column_name,
       CAST(news_count AS DOUBLE) AS value, 1 AS phase, load_no, file_name, line_no
FROM ({YEARLY_COUNT_PARSE}) p WHERE reject_reason IS NULL
"""

AVG_LEN_WRITES = rf"""
SELECT 'news_yearly_stats' AS table_name, 'total' AS row_key, 'metrics:avg_headline_len' AS column_name,
       avg_headline_len AS value, 1 AS phase, load_no, file_name, CAST(0 AS BIGINT) AS line_no
FROM ({LOAD_HEADLINE_AVGLEN_SCALAR}) s WHERE avg_headline_len IS NOT NULL
"""


def merged_cells(*writes: str) -> str:
    """Stored numeric cells with the given writes applied, last write winning per cell."""
    union = " UNION ALL ".join(f"SELECT * FROM ({w}) w" for w in (STORED_NUMBERS, *writes))
    return f"""
SELECT table_name, row_key, column_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, column_name
                               ORDER BY phase DESC, load_no DESC NULLS LAST, file_name DESC NULLS LAST,
                                        line_no DESC NULLS LAST) AS rn
  FROM ({union}) u) r
WHERE rn = 1
"""


PUBLISH_KEYED_TABLES = merged_cells(AUTHOR_WRITES, CATEGORY_WRITES, YEARLY_WRITES, AVG_LEN_WRITES)

PUBLISH_AUTHOR_INFLUENCE = f"""
SELECT row_key, max(value) FILTER (WHERE column_name = 'profile:influence_score') AS influence_score
FROM ({merged_cells(AUTHOR_WRITES)}) m WHERE table_name = 'news_author_influence' GROUP BY row_key
"""

PUBLISH_HOT_CATEGORIES = f"""
SELECT row_key,
       CAST(max(value) FILTER (WHERE column_name = 'stats:article_count') AS BIGINT) AS article_count,
       max(value) FILTER (WHERE column_name = 'stats:avg_headline_len') AS avg_headline_len,
       max(value) FILTER (WHERE column_name = 'stats:hot_score') AS hot_score
FROM ({merged_cells(CATEGORY_WRITES)}) m WHERE table_name = 'news_category_hot' GROUP BY row_key
"""


def _yearly_view(cells: str) -> str:
    return f"""
SELECT row_key,
       CAST(max(value) FILTER (WHERE column_name = 'metrics:news_count') AS BIGINT) AS news_count,
       max(value) FILTER (WHERE column_name = 'metrics:avg_headline_len') AS avg_headline_len
FROM ({cells}) m WHERE table_name = 'news_yearly_stats' GROUP BY row_key
"""


PUBLISH_YEARLY_COUNTS = _yearly_view(merged_cells(YEARLY_WRITES))

PUBLISH_AVG_HEADLINE_LEN = _yearly_view(merged_cells(AVG_LEN_WRITES))

FEED_WRITES = rf"""
SELECT 'news_author_influence' AS table_name, k AS row_key, 'profile:influence_score' AS column_name,
       arg_min(influence_score, author) AS value, 1 AS phase, 0 AS load_no, '' AS file_name, CAST(0 AS BIGINT) AS line_no
FROM (SELECT *, {_trim('author')} AS k FROM ({AUTHOR_INFLUENCE}) i) a WHERE k <> '' GROUP BY k
UNION ALL
SELECT 'news_category_hot', k, c.column_name, c.value, 1, 0, '', CAST(0 AS BIGINT)
FROM (SELECT k, arg_max({{'n': article_count, 'a': avg_headline_len, 'h': hot_score}},
                        (CASE WHEN hot_score IS NULL THEN 1 ELSE 0 END, -hot_score, category)) AS s
      FROM (SELECT *, {_trim('category')} AS k FROM ({HOT_CATEGORIES}) h) x WHERE k <> '' GROUP BY k) g,
     (SELECT unnest([{{'column_name': 'stats:article_count', 'value': CAST(g.s.n AS DOUBLE)}},
                     {{'column_name': 'stats:avg_headline_len', 'value': g.s.a}},
                     {{'column_name': 'stats:hot_score', 'value': g.s.h}}], recursive := true)) c
UNION ALL
SELECT 'news_yearly_stats', k, 'metrics:news_count', CAST(arg_max(news_count, year) AS DOUBLE), 1, 0, '', CAST(0 AS BIGINT)
FROM (SELECT *, {_trim('year')} AS k FROM ({YEARLY_COUNTS}) y) x WHERE k IS NOT NULL AND k <> '' GROUP BY k
UNION ALL
SELECT 'news_yearly_stats', 'total', 'metrics:avg_headline_len', avg_headline_len, 1, 0, '', CAST(0 AS BIGINT)
FROM ({AVG_HEADLINE_LEN}) v
"""

REBUILD_KEYED_TABLES_FROM_FEED = merged_cells(FEED_WRITES)

# ---- lookups -------------------------------------------------------------------------------


def _cell(table: str, column: str) -> str:
    return (f"(SELECT row_key, value FROM ({LATEST_STORE_CELLS}) l "
            f"WHERE table_name = '{table}' AND column_name = '{column}')")


def _int(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


LOOKUP_AUTHORS = rf"""
SELECT r.request_id, r.lookup_key, c.value IS NOT NULL AS found, {_decimal(_trim('c.value'))} AS influence_score
FROM (SELECT * FROM lookup_requests WHERE section = 'author') r
LEFT JOIN {_cell('news_author_influence', 'profile:influence_score')} c ON r.lookup_key = c.row_key
"""

LOOKUP_CATEGORIES = rf"""
SELECT r.request_id, r.lookup_key, (n.value IS NOT NULL OR a.value IS NOT NULL OR h.value IS NOT NULL) AS found,
       {_int('n.value')} AS article_count, {_decimal(_trim('a.value'))} AS avg_headline_len,
       {_decimal(_trim('h.value'))} AS hot_score
FROM (SELECT * FROM lookup_requests WHERE section = 'category') r
LEFT JOIN {_cell('news_category_hot', 'stats:article_count')} n ON r.lookup_key = n.row_key
LEFT JOIN {_cell('news_category_hot', 'stats:avg_headline_len')} a ON r.lookup_key = a.row_key
LEFT JOIN {_cell('news_category_hot', 'stats:hot_score')} h ON r.lookup_key = h.row_key
"""

LOOKUP_YEARS = rf"""
SELECT r.request_id, r.lookup_key, c.value IS NOT NULL AS found, {_int('c.value')} AS news_count
FROM (SELECT * FROM lookup_requests WHERE section = 'year') r
LEFT JOIN {_cell('news_yearly_stats', 'metrics:news_count')} c ON r.lookup_key = c.row_key
"""

LOOKUP_AVG_HEADLINE_LEN = rf"""
SELECT r.request_id, c.value IS NOT NULL AS found, {_decimal(_trim('c.value'))} AS avg_headline_len
FROM (SELECT * FROM lookup_requests WHERE section = 'average') r
LEFT JOIN (SELECT value FROM {_cell('news_yearly_stats', 'metrics:avg_headline_len')} t WHERE row_key = 'total') c ON true
"""

NEWS_LOOKUP_REPORT = rf"""
SELECT request_id, CAST(1 AS INTEGER) AS line_no,
       CASE WHEN influence_score IS NOT NULL
            THEN 'Author: ' || coalesce(lookup_key, 'null') || ' | Influence Score: ' || CAST(influence_score AS VARCHAR)
            ELSE 'No data found for author "' || coalesce(lookup_key, 'null') || '"' END AS text
FROM ({LOOKUP_AUTHORS}) a
UNION ALL
SELECT request_id, CAST(g.i AS INTEGER), g.t
FROM ({LOOKUP_CATEGORIES}) c,
     (SELECT unnest(CASE WHEN c.article_count IS NOT NULL AND c.avg_headline_len IS NOT NULL AND c.hot_score IS NOT NULL
                         THEN ['Category: ' || coalesce(c.lookup_key, 'null'),
                               '  - Article Count: ' || CAST(c.article_count AS VARCHAR),
                               '  - Avg Headline Length: ' || CAST(c.avg_headline_len AS VARCHAR),
                               '  - Hot Score: ' || CAST(c.hot_score AS VARCHAR)]
                         ELSE ['No data found for category "' || coalesce(c.lookup_key, 'null') || '"'] END) AS t,
             generate_subscripts(CASE WHEN c.article_count IS NOT NULL AND c.avg_headline_len IS NOT NULL
                                           AND c.hot_score IS NOT NULL THEN [1, 2, 3, 4] ELSE [1] END, 1) AS i) g
UNION ALL
SELECT request_id, CAST(1 AS INTEGER),
       CASE WHEN news_count IS NOT NULL
            THEN 'Year: ' || coalesce(lookup_key, 'null') || ' | News Count: ' || CAST(news_count AS VARCHAR)
            ELSE 'No news count data found for year "' || coalesce(lookup_key, 'null') || '"' END
FROM ({LOOKUP_YEARS}) y
UNION ALL
SELECT request_id, CAST(1 AS INTEGER),
       CASE WHEN avg_headline_len IS NOT NULL
            THEN 'Overall Average Headline Length: ' || CAST(avg_headline_len AS VARCHAR) || ' characters'
            ELSE 'No average headline length data found' END
FROM ({LOOKUP_AVG_HEADLINE_LEN}) v
"""

INGEST_NEWS_FEED = CLEAN_ARTICLES

# ---- streaming jobs: their final state after all input equals these batch results --------

STREAM_INGEST_NEWS_FEED = CLEAN_ARTICLES

STREAM_DAILY_CATEGORY_COUNTS = rf"""
SELECT day AT TIME ZONE 'UTC' AS window_start, (day + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS window_end,
       category, count(*) AS article_count
FROM (SELECT a.category, time_bucket(INTERVAL 1 DAY, f.received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS day
      FROM ({CLEAN_ARTICLES}) a JOIN feed_lines f ON a.line_id = f.line_id) x
GROUP BY day, category
"""

STREAM_DEDUP_FEED_LINES = r"""
SELECT feed_file, line_no, line_id, received_at AT TIME ZONE 'UTC' AS received_at, value
FROM (SELECT *, row_number() OVER (PARTITION BY feed_file, line_no ORDER BY received_at, line_id) AS rn
      FROM feed_lines) x
WHERE rn = 1
"""

STREAM_LATE_ARRIVAL_COUNTS = rf"""
SELECT CAST(to_timestamp(floor(epoch_us(f.received_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
       count(*) AS cleaned_count, count(l.line_id) AS late_count
FROM ({CLEAN_ARTICLES}) a JOIN feed_lines f ON a.line_id = f.line_id
LEFT JOIN ({LATE_ARRIVALS}) l ON a.line_id = l.line_id
GROUP BY 1
"""

STREAM_CATEGORY_WRITES = rf"""
SELECT 'news_category_hot' AS table_name, category AS row_key, c.column_name, c.value, 1 AS phase,
       0 AS load_no, '' AS file_name, CAST(0 AS BIGINT) AS line_no
FROM ({HOT_CATEGORIES}) h,
     (SELECT unnest([{{'column_name': 'stats:article_count', 'value': CAST(h.article_count AS DOUBLE)}},
                     {{'column_name': 'stats:avg_headline_len', 'value': h.avg_headline_len}},
                     {{'column_name': 'stats:hot_score', 'value': h.hot_score}}], recursive := true)) c
"""

STREAM_PUBLISH_HOT_CATEGORIES = f"""
SELECT row_key,
       CAST(max(value) FILTER (WHERE column_name = 'stats:article_count') AS BIGINT) AS article_count,
       max(value) FILTER (WHERE column_name = 'stats:avg_headline_len') AS avg_headline_len,
       max(value) FILTER (WHERE column_name = 'stats:hot_score') AS hot_score
FROM ({merged_cells(STREAM_CATEGORY_WRITES)}) m WHERE table_name = 'news_category_hot' GROUP BY row_key
"""
