"""Reference SQL for the named jobs, written for DuckDB.

Each constant states in plain SQL what one job returns, over the raw tables
registered as views under their own names (``reviews``, ``businesses``,
``friendships``, ``lexicon``, ``stopwords``, ``documents``). The tests run
both and compare. The SQL is deliberately naive (no attention to scale): it
is a specification, not an implementation.

DuckDB's regular expressions are RE2, whose ``\\s`` lacks the vertical tab, so
white space is spelled out as a class.
"""

from __future__ import annotations

WS = r"[\t\n\x0B\f\r ]"

REVIEW_ROWS = """review_rows AS (
  SELECT * FROM reviews
  WHERE NOT (review_id IS NOT DISTINCT FROM 'review_id' AND user_id IS NOT DISTINCT FROM 'user_id'
    AND business_id IS NOT DISTINCT FROM 'business_id'
    AND review_text IS NOT DISTINCT FROM 'review_text'
    AND review_date IS NOT DISTINCT FROM 'review_date'))"""

CLEAN_REVIEWS = REVIEW_ROWS + """,
clean_reviews AS (
  SELECT row_number() OVER () AS rid, review_id, user_id, business_id, review_text, review_date,
    CASE WHEN review_text IS NULL OR review_text = '' THEN ''
         WHEN length(b) % 4 = 0 AND (instr(b, '=') = 0 OR substr(b, instr(b, '=')) IN ('=', '=='))
         THEN TRY(decode(from_base64(b))) END AS text,
    CASE WHEN us BETWEEN -62135596800000000 AND 253402300799999999
         THEN make_timestamp(us) END AS reviewed_at
  FROM (SELECT *, regexp_replace(review_text, '[^A-Za-z0-9+/=]+', '', 'g') AS b,
          TRY_CAST(trunc(TRY_CAST(regexp_replace(review_date, '^WS+|WS+$', '', 'g') AS DOUBLE)
                         * 1000000) AS BIGINT) AS us
        FROM review_rows) r)""".replace("WS", WS)

BUSINESS_ROWS = """business_rows AS (
  SELECT * FROM businesses
  WHERE NOT (business_id IS NOT DISTINCT FROM 'business_id' AND name IS NOT DISTINCT FROM 'name'
    AND address IS NOT DISTINCT FROM 'address' AND city IS NOT DISTINCT FROM 'city'
    AND state IS NOT DISTINCT FROM 'state' AND postal_code IS NOT DISTINCT FROM 'postal_code'
    AND latitude IS NOT DISTINCT FROM 'latitude' AND longitude IS NOT DISTINCT FROM 'longitude'
    AND stars IS NOT DISTINCT FROM 'stars' AND review_count IS NOT DISTINCT FROM 'review_count'
    AND categories IS NOT DISTINCT FROM 'categories')),
clean_businesses AS (
  SELECT business_id, city,
    CASE WHEN isfinite(s) THEN s END AS stars
  FROM (SELECT *, TRY_CAST(regexp_replace(stars, '^WS+|WS+$', '', 'g') AS DOUBLE) AS s
        FROM business_rows) b),
listed AS (
  SELECT business_id, any_value(city) AS city, any_value(stars) AS stars
  FROM clean_businesses GROUP BY business_id)""".replace("WS", WS)

EDGES = """edges AS (
  SELECT src_user_id, dst_user_id FROM friendships
  WHERE NOT (src_user_id IS NOT DISTINCT FROM 'src_user_id'
             AND dst_user_id IS NOT DISTINCT FROM 'dst_user_id'))"""

WORDS = """lex_lines AS (
  SELECT line_no, regexp_split_to_array(regexp_replace(line, '^WS+|WS+$', '', 'g'), 'WS+') AS p
  FROM lexicon),
lex AS (
  SELECT term, score FROM (
    SELECT array_to_string(p[1:len(p) - 1], ' ') AS term, CAST(p[len(p)] AS INTEGER) AS score,
           row_number() OVER (PARTITION BY array_to_string(p[1:len(p) - 1], ' ')
                              ORDER BY line_no DESC) AS rn
    FROM lex_lines
    WHERE len(p) >= 2 AND regexp_full_match(p[len(p)], '[+-]?[0-9]+')
      AND TRY_CAST(p[len(p)] AS INTEGER) IS NOT NULL) x
  WHERE rn = 1),
stop AS (
  SELECT DISTINCT word FROM (
    SELECT CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS word
    FROM stopwords) s
  WHERE word <> '')""".replace("WS", WS)


def _tokens(ascii_lower: bool) -> str:
    lowered = ("translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
               if ascii_lower else "lower(text)")
    return f"""tok AS (
  SELECT rid, review_id, user_id, business_id, reviewed_at, text,
    coalesce(regexp_extract_all(translate({lowered}, '?.!/;:', ''), '[^\\t\\n\\x0B\\f\\r ]+'),
             []) AS toks
  FROM clean_reviews),
tk AS (
  SELECT rid, unnest(toks) AS t, generate_subscripts(toks, 1) AS pos FROM tok),
tk_flag AS (
  SELECT rid, t, pos, t IN (SELECT word FROM stop) AS is_stop FROM tk)"""


DEFAULT_KEPT = """kept AS (SELECT rid, t, pos FROM tk_flag WHERE NOT is_stop)"""

# Legacy removal: a token survives when its position minus that of the latest
# non-stop token at or before it is even (0 when there is none).
LEGACY_KEPT = """kept AS (
  SELECT rid, t, pos FROM (
    SELECT *, max(CASE WHEN NOT is_stop THEN pos ELSE 0 END)
                OVER (PARTITION BY rid ORDER BY pos ROWS UNBOUNDED PRECEDING) AS last_word
    FROM tk_flag) x
  WHERE (pos - last_word) % 2 = 0)"""

POLARITY = """pol AS (
  SELECT tok.rid, any_value(tok.review_id) AS review_id, any_value(tok.user_id) AS user_id,
    any_value(tok.business_id) AS business_id, any_value(tok.reviewed_at) AS reviewed_at,
    CAST(coalesce(sum(lex.score), 0) AS BIGINT) AS polarity,
    CAST(count(kept.t) AS BIGINT) AS n_tokens, CAST(count(lex.score) AS BIGINT) AS n_matched
  FROM tok LEFT JOIN kept ON kept.rid = tok.rid LEFT JOIN lex ON lex.term = kept.t
  GROUP BY tok.rid)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


def _sentiment(ascii_lower: bool = False, legacy: bool = False) -> str:
    return _with(CLEAN_REVIEWS, WORDS, _tokens(ascii_lower),
                 LEGACY_KEPT if legacy else DEFAULT_KEPT, POLARITY)


SENTIMENT = _sentiment()

LOAD_REVIEWS = _with(CLEAN_REVIEWS) + """
SELECT review_id, user_id, business_id, text, reviewed_at FROM clean_reviews"""

LOAD_BUSINESSES = _with(BUSINESS_ROWS) + "SELECT business_id, city, stars FROM clean_businesses"

LOAD_FRIENDSHIPS = _with(EDGES) + "SELECT src_user_id, dst_user_id FROM edges"

LOAD_LEXICON = _with(WORDS) + "SELECT term, score FROM lex"

LOAD_STOPWORDS = _with(WORDS) + "SELECT word FROM stop"

SOURCE_ROW_COUNTS = _with(REVIEW_ROWS, BUSINESS_ROWS, EDGES) + """
SELECT 'reviews' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM review_rows
UNION ALL SELECT 'businesses', CAST(count(*) AS BIGINT) FROM business_rows
UNION ALL SELECT 'friendships', CAST(count(*) AS BIGINT) FROM edges"""

DISTINCT_REVIEWERS = _with(REVIEW_ROWS) + """
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n_users FROM review_rows"""

MEAN_REVIEW_LENGTH = _with(CLEAN_REVIEWS) + """
SELECT avg(length(text)) AS avg_length FROM clean_reviews"""

MOST_REVIEWED_BUSINESSES = _with(REVIEW_ROWS) + """
SELECT business_id, n_reviews, CAST(row_number() OVER (ORDER BY n_reviews DESC, business_id) AS INTEGER) AS rank
FROM (SELECT business_id, CAST(count(*) AS BIGINT) AS n_reviews FROM review_rows GROUP BY business_id) c
ORDER BY n_reviews DESC, business_id LIMIT 10"""

TOP_REVIEWERS = _with(REVIEW_ROWS) + """
SELECT user_id, n_reviews, CAST(row_number() OVER (ORDER BY n_reviews DESC, user_id) AS INTEGER) AS rank
FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews FROM review_rows GROUP BY user_id) c
ORDER BY n_reviews DESC, user_id LIMIT 10"""

REVIEWS_PER_YEAR = _with(CLEAN_REVIEWS) + """
SELECT CAST(year(reviewed_at) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_reviews
FROM clean_reviews GROUP BY 1 ORDER BY 1 NULLS FIRST"""

REVIEW_TIME_SPAN = _with(CLEAN_REVIEWS) + """
SELECT min(reviewed_at) AS first_review, max(reviewed_at) AS last_review FROM clean_reviews"""

REVIEWER_PROFILES = _with(CLEAN_REVIEWS) + """
SELECT user_id, avg(length(text)) AS avg_length, CAST(count(*) AS BIGINT) AS n_reviews
FROM clean_reviews GROUP BY user_id"""

LENGTH_ACTIVITY_CORRELATION = _with(CLEAN_REVIEWS) + """
SELECT avg(avg_length) AS mean_avg_length, avg(n_reviews) AS mean_n_reviews,
  CASE WHEN count(*) >= 2 AND var_pop(avg_length) > 0 AND var_pop(n_reviews) > 0
       THEN corr(avg_length, n_reviews) END AS pearson_r
FROM (SELECT user_id, avg(length(text)) AS avg_length, CAST(count(*) AS DOUBLE) AS n_reviews
      FROM clean_reviews GROUP BY user_id) p
WHERE avg_length IS NOT NULL"""

REVIEWS_PER_MONTH = _with(CLEAN_REVIEWS) + """
SELECT CAST(date_trunc('month', reviewed_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_reviews,
  CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
FROM clean_reviews WHERE reviewed_at IS NOT NULL GROUP BY 1"""

REVIEW_LENGTH_BY_YEAR = _with(CLEAN_REVIEWS) + """
SELECT CAST(year(reviewed_at) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_reviews,
  avg(length(text)) AS avg_length
FROM clean_reviews WHERE reviewed_at IS NOT NULL GROUP BY 1"""

REVIEWER_ACTIVITY_SPAN = _with(CLEAN_REVIEWS) + """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews,
  CAST(count(DISTINCT business_id) AS BIGINT) AS n_businesses,
  min(reviewed_at) AS first_review, max(reviewed_at) AS last_review
FROM clean_reviews GROUP BY user_id"""

MEAN_RATING_BY_CITY = _with(BUSINESS_ROWS) + """
SELECT city, avg(stars) AS avg_stars FROM clean_businesses
WHERE city IS NOT NULL AND city <> '' GROUP BY city"""

MEAN_RATING_BY_NORMALIZED_CITY = _with(BUSINESS_ROWS) + r"""
SELECT city_key, CAST(count(*) AS BIGINT) AS n_businesses, avg(stars) AS avg_stars
FROM (SELECT business_id, stars,
        lower(regexp_replace(nfc_normalize(city),
          '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x0B]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x0B]+$',
          '', 'g')) AS city_key
      FROM listed WHERE city IS NOT NULL) k
WHERE city_key <> '' GROUP BY city_key"""

CITY_REVIEWS = """city_reviews AS (
  SELECT r.*, l.city FROM clean_reviews r JOIN listed l USING (business_id)
  WHERE l.city IS NOT NULL AND l.city <> '')"""

MOST_REVIEWED_BUSINESSES_PER_CITY = _with(CLEAN_REVIEWS, BUSINESS_ROWS, CITY_REVIEWS) + """
SELECT city, business_id, n_reviews, rank FROM (
  SELECT city, business_id, n_reviews,
    CAST(row_number() OVER (PARTITION BY city ORDER BY n_reviews DESC, business_id) AS INTEGER) AS rank
  FROM (SELECT city, business_id, CAST(count(*) AS BIGINT) AS n_reviews
        FROM city_reviews GROUP BY city, business_id) c) x
WHERE rank <= 10"""

REVIEWS_PER_YEAR_BY_CITY = _with(CLEAN_REVIEWS, BUSINESS_ROWS, CITY_REVIEWS) + """
SELECT city, CAST(year(reviewed_at) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_reviews
FROM city_reviews WHERE reviewed_at IS NOT NULL GROUP BY 1, 2"""

TOP_BUSINESSES_BY_SENTIMENT = SENTIMENT + """
SELECT business_id, score, CAST(row_number() OVER (ORDER BY score DESC, business_id) AS INTEGER) AS rank
FROM (SELECT business_id, CAST(sum(polarity) AS BIGINT) AS score FROM pol GROUP BY business_id) s
ORDER BY score DESC, business_id LIMIT 10"""

TOP_BUSINESSES_BY_SENTIMENT_LEGACY = _sentiment(ascii_lower=True, legacy=True) + """
SELECT business_id, score, CAST(row_number() OVER (ORDER BY score DESC, business_id) AS INTEGER) AS rank
FROM (SELECT business_id, CAST(sum(polarity) AS BIGINT) AS score FROM pol GROUP BY business_id) s
ORDER BY score DESC, business_id LIMIT 10"""

REVIEW_TOKENS = SENTIMENT + """
SELECT tok.review_id, tok.user_id, tok.business_id,
  coalesce((SELECT list(k.t ORDER BY k.pos) FROM kept k WHERE k.rid = tok.rid), []) AS tokens
FROM tok"""

REVIEW_POLARITY = SENTIMENT + """
SELECT review_id, user_id, business_id, polarity, n_tokens, n_matched FROM pol"""

BUSINESS_SENTIMENT_SCORES = SENTIMENT + """
SELECT business_id, CAST(count(*) AS BIGINT) AS n_reviews, CAST(sum(polarity) AS BIGINT) AS score,
  sum(polarity) / count(*) AS mean_polarity,
  CAST(count(*) FILTER (WHERE polarity > 0) AS BIGINT) AS n_positive,
  CAST(count(*) FILTER (WHERE polarity < 0) AS BIGINT) AS n_negative
FROM pol GROUP BY business_id"""

USER_SENTIMENT_PROFILES = SENTIMENT + """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews, CAST(sum(polarity) AS BIGINT) AS total_polarity,
  sum(polarity) / count(*) AS mean_polarity, CAST(count(DISTINCT business_id) AS BIGINT) AS n_businesses
FROM pol GROUP BY user_id"""

POLARITY_HISTOGRAM = SENTIMENT + """
SELECT polarity, CAST(count(*) AS BIGINT) AS n_reviews FROM pol GROUP BY polarity"""

SENTIMENT_PER_YEAR = SENTIMENT + """
SELECT CAST(year(reviewed_at) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_reviews,
  CAST(sum(polarity) AS BIGINT) AS total_polarity, sum(polarity) / count(*) AS mean_polarity
FROM pol GROUP BY 1"""

CITY_SENTIMENT = SENTIMENT.rstrip() + ",\n" + BUSINESS_ROWS + """
SELECT l.city, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(DISTINCT p.business_id) AS BIGINT) AS n_businesses,
  CAST(sum(p.polarity) AS BIGINT) AS total_polarity, sum(p.polarity) / count(*) AS mean_polarity
FROM pol p JOIN listed l USING (business_id)
WHERE l.city IS NOT NULL AND l.city <> '' GROUP BY l.city"""

TOP_BUSINESSES_BY_SENTIMENT_PER_CITY = SENTIMENT.rstrip() + ",\n" + BUSINESS_ROWS + """
SELECT city, business_id, score, rank FROM (
  SELECT city, business_id, score,
    CAST(row_number() OVER (PARTITION BY city ORDER BY score DESC, business_id) AS INTEGER) AS rank
  FROM (SELECT l.city, p.business_id, CAST(sum(p.polarity) AS BIGINT) AS score
        FROM pol p JOIN listed l USING (business_id)
        WHERE l.city IS NOT NULL AND l.city <> '' GROUP BY 1, 2) s) x
WHERE rank <= 10"""

STARS_MEAN_POLARITY = """rated AS (
  SELECT l.business_id, l.stars, avg(p.polarity) AS mean_polarity
  FROM pol p JOIN listed l USING (business_id)
  WHERE l.stars IS NOT NULL GROUP BY l.business_id, l.stars)"""

STARS_SENTIMENT_CORRELATION = SENTIMENT.rstrip() + ",\n" + BUSINESS_ROWS + ",\n" + STARS_MEAN_POLARITY + """
SELECT CAST(count(*) AS BIGINT) AS n_businesses,
  CASE WHEN count(*) >= 2 AND var_pop(stars) > 0 AND var_pop(mean_polarity) > 0
       THEN corr(stars, mean_polarity) END AS pearson_r
FROM rated"""

BUSINESS_STAR_REGRESSION = SENTIMENT.rstrip() + ",\n" + BUSINESS_ROWS + ",\n" + STARS_MEAN_POLARITY + """
SELECT CAST(count(*) AS BIGINT) AS n_businesses,
  CASE WHEN ok THEN regr_slope(stars, mean_polarity) END AS slope,
  CASE WHEN ok THEN regr_intercept(stars, mean_polarity) END AS intercept,
  CASE WHEN ok THEN regr_r2(stars, mean_polarity) END AS r2
FROM (SELECT *, count(*) OVER () >= 2 AND var_pop(stars) OVER () > 0
               AND var_pop(mean_polarity) OVER () > 0 AS ok FROM rated) r
GROUP BY ok"""

CITY_RATING_GAP = SENTIMENT.rstrip() + ",\n" + BUSINESS_ROWS + ",\n" + STARS_MEAN_POLARITY + """,
line AS (
  SELECT CASE WHEN ok THEN regr_slope(stars, mean_polarity) END AS slope,
    CASE WHEN ok THEN regr_intercept(stars, mean_polarity) END AS intercept
  FROM (SELECT *, count(*) OVER () >= 2 AND var_pop(stars) OVER () > 0
                 AND var_pop(mean_polarity) OVER () > 0 AS ok FROM rated) r
  GROUP BY ok)
SELECT city, CAST(count(*) AS BIGINT) AS n_businesses, avg(r.stars) AS avg_stars,
  any_value(intercept) + any_value(slope) * avg(mean_polarity) AS implied_stars,
  avg(r.stars) - (any_value(intercept) + any_value(slope) * avg(mean_polarity)) AS gap
FROM rated r JOIN listed USING (business_id), line WHERE city <> '' GROUP BY city"""

BUSINESS_KEYWORDS = SENTIMENT.rstrip() + """,
uses AS (
  SELECT business_id, t AS token, CAST(count(*) AS BIGINT) AS n_uses
  FROM kept JOIN tok USING (rid) GROUP BY business_id, t),
weighed AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY token) AS BIGINT) AS n_businesses,
    (SELECT count(DISTINCT business_id) FROM uses) AS n FROM uses),
rounded AS (SELECT * EXCLUDE (n), round(n_uses * ln(n / n_businesses), 6) AS weight FROM weighed)
SELECT business_id, token, n_uses, n_businesses, weight,
  CAST(row_number() OVER (PARTITION BY business_id ORDER BY weight DESC, token) AS INTEGER) AS rank
FROM rounded WHERE weight > 0 QUALIFY rank <= 10"""

TERM_COUNTS = """terms AS (
  SELECT k.t AS token, CAST(count(*) AS BIGINT) AS n_occurrences,
    bool_or(lex.term IS NOT NULL) AS is_match
  FROM kept k LEFT JOIN lex ON lex.term = k.t GROUP BY k.t)"""

TOP_TERMS = SENTIMENT.rstrip() + ",\n" + TERM_COUNTS + """
SELECT token, n_occurrences,
  CAST(row_number() OVER (ORDER BY n_occurrences DESC, token) AS INTEGER) AS rank
FROM terms ORDER BY n_occurrences DESC, token LIMIT 10"""

TOP_UNSCORED_TERMS = SENTIMENT.rstrip() + ",\n" + TERM_COUNTS + """
SELECT token, n_occurrences,
  CAST(row_number() OVER (ORDER BY n_occurrences DESC, token) AS INTEGER) AS rank
FROM terms WHERE NOT is_match ORDER BY n_occurrences DESC, token LIMIT 10"""

LEXICON_TERM_CONTRIBUTIONS = SENTIMENT + """
SELECT lex.term, lex.score, CAST(count(*) AS BIGINT) AS n_matches,
  CAST(count(DISTINCT k.rid) AS BIGINT) AS n_reviews, CAST(count(*) * lex.score AS BIGINT) AS total_score
FROM kept k JOIN lex ON lex.term = k.t GROUP BY lex.term, lex.score"""

DEGREES = """deg AS (
  SELECT 'out' AS direction, src_user_id AS user_id, CAST(count(*) AS BIGINT) AS degree
  FROM edges GROUP BY src_user_id
  UNION ALL
  SELECT 'in', dst_user_id, CAST(count(*) AS BIGINT) FROM edges GROUP BY dst_user_id)"""

OUT_DEGREES = _with(EDGES) + """
SELECT src_user_id AS user_id, CAST(count(*) AS BIGINT) AS degree FROM edges GROUP BY 1"""

IN_DEGREES = _with(EDGES) + """
SELECT dst_user_id AS user_id, CAST(count(*) AS BIGINT) AS degree FROM edges GROUP BY 1"""

TOP_DEGREE_USERS = _with(EDGES, DEGREES) + """
SELECT direction, user_id, degree, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY direction ORDER BY degree DESC, user_id) AS INTEGER) AS rank
  FROM deg) x
WHERE rank <= 10"""

DEGREE_STATS = _with(EDGES, DEGREES) + """
SELECT direction, CAST(count(*) AS BIGINT) AS n_users, avg(degree) AS mean_degree,
  CAST(median(degree) AS DOUBLE) AS median_degree
FROM deg GROUP BY direction"""

DEGREE_STATS_FLOORED = _with(EDGES, DEGREES) + """
SELECT direction, CAST(count(*) AS BIGINT) AS n_users, CAST(sum(degree) // count(*) AS BIGINT) AS mean_degree,
  CAST(floor(median(degree)) AS BIGINT) AS median_degree
FROM deg GROUP BY direction"""

DEGREE_HISTOGRAM = _with(EDGES, DEGREES) + """
SELECT direction, degree, CAST(count(*) AS BIGINT) AS n_users FROM deg GROUP BY 1, 2"""

UNDIRECTED = """pairs AS (
  SELECT DISTINCT least(src_user_id, dst_user_id) AS a, greatest(src_user_id, dst_user_id) AS b
  FROM edges WHERE src_user_id <> dst_user_id)"""

RECIPROCAL_FRIENDSHIPS = _with(EDGES) + """
SELECT DISTINCT e.src_user_id AS user_a, e.dst_user_id AS user_b
FROM edges e JOIN edges f ON f.src_user_id = e.dst_user_id AND f.dst_user_id = e.src_user_id
WHERE e.src_user_id < e.dst_user_id"""

DEGREE_ACTIVITY_CORRELATION = _with(REVIEW_ROWS, EDGES) + """
SELECT CAST(count(*) AS BIGINT) AS n_users,
  CASE WHEN count(*) >= 2 AND var_pop(out_degree) > 0 AND var_pop(n_reviews) > 0
       THEN corr(out_degree, n_reviews) END AS pearson_r
FROM (SELECT r.user_id, CAST(count(*) AS DOUBLE) AS n_reviews,
        CAST(coalesce(any_value(o.d), 0) AS DOUBLE) AS out_degree
      FROM review_rows r
      LEFT JOIN (SELECT src_user_id, count(*) AS d FROM edges GROUP BY 1) o ON o.src_user_id = r.user_id
      GROUP BY r.user_id) u"""

FRIEND_CO_REVIEWS = _with(REVIEW_ROWS, EDGES, UNDIRECTED) + """,
reviewed AS (SELECT DISTINCT user_id, business_id FROM review_rows)
SELECT x.business_id, CAST(any_value(nr.n) AS BIGINT) AS n_reviewers, CAST(count(*) AS BIGINT) AS n_friend_pairs
FROM pairs p
JOIN reviewed x ON x.user_id = p.a
JOIN reviewed y ON y.user_id = p.b AND y.business_id = x.business_id
JOIN (SELECT business_id, count(*) AS n FROM reviewed GROUP BY 1) nr ON nr.business_id = x.business_id
GROUP BY x.business_id"""

FRIENDSHIP_TRIANGLES = _with(EDGES, UNDIRECTED) + """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_triangles FROM (
  SELECT unnest([p.a, p.b, q.b]) AS user_id
  FROM pairs p JOIN pairs q ON q.a = p.a AND q.b > p.b
  JOIN pairs r ON r.a = p.b AND r.b = q.b) t
GROUP BY user_id"""

FRIENDSHIP_COMPONENTS = _with(EDGES, UNDIRECTED) + """,
verts AS (SELECT src_user_id AS v FROM edges UNION SELECT dst_user_id FROM edges),
arcs AS (SELECT a AS u, b AS v FROM pairs UNION ALL SELECT b, a FROM pairs),
reach AS (
  SELECT * FROM (WITH RECURSIVE walk(v, r) AS (
    SELECT v, v FROM verts
    UNION
    SELECT arcs.v, walk.r FROM walk JOIN arcs ON arcs.u = walk.v)
  SELECT * FROM walk) w),
labels AS (SELECT v AS user_id, min(r) AS component_id FROM reach GROUP BY v)
SELECT user_id, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM labels"""

REVIEW_QUALITY_REPORT = _with(CLEAN_REVIEWS, BUSINESS_ROWS) + """
SELECT
  CAST((SELECT count(*) FROM review_rows) AS BIGINT) AS n_rows,
  CAST((SELECT count(*) FROM reviews) - (SELECT count(*) FROM review_rows) AS BIGINT) AS n_header_rows,
  CAST((SELECT count(*) FROM review_rows WHERE review_text IS NULL OR review_text = '') AS BIGINT) AS n_empty_body,
  CAST((SELECT count(*) FROM clean_reviews WHERE text IS NULL) AS BIGINT) AS n_undecodable,
  CAST((SELECT count(*) FROM clean_reviews WHERE reviewed_at IS NULL) AS BIGINT) AS n_bad_time,
  CAST((SELECT count(*) FROM review_rows)
       - (SELECT count(*) FROM (SELECT DISTINCT review_id, user_id, business_id, review_text, review_date
                                FROM review_rows) d) AS BIGINT) AS n_repeated_rows,
  CAST((SELECT count(*) FROM (SELECT review_id FROM review_rows GROUP BY 1 HAVING count(*) > 1) i) AS BIGINT)
    AS n_repeated_ids,
  CAST((SELECT count(*) FROM review_rows r
        WHERE NOT EXISTS (SELECT 1 FROM business_rows b WHERE b.business_id = r.business_id)) AS BIGINT)
    AS n_unlisted_business"""

QUARANTINE_BAD_REVIEWS = _with(CLEAN_REVIEWS) + """
SELECT review_id, user_id, business_id, review_text, review_date,
  concat_ws(',', CASE WHEN text IS NULL THEN 'body' END, CASE WHEN reviewed_at IS NULL THEN 'date' END) AS reason
FROM clean_reviews WHERE text IS NULL OR reviewed_at IS NULL"""

DUPLICATE_REVIEWS = _with(REVIEW_ROWS) + """
SELECT review_id, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT (user_id, business_id, review_text, review_date)) AS BIGINT) AS n_versions
FROM review_rows GROUP BY review_id HAVING count(*) > 1"""

COUNT_LINES_CONTAINING = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
SELECT needle, CAST(count(*) FILTER (WHERE contains(line, needle)) AS BIGINT) AS n_lines,
  CAST(count(*) AS BIGINT) AS total_lines
FROM lines, (VALUES ('a'), ('b')) n(needle) GROUP BY needle"""

STREAMING_DEGREES = _with(EDGES, DEGREES) + """
SELECT direction, user_id, degree FROM deg"""

STREAMING_CLEAN_REVIEWS = LOAD_REVIEWS + """
WHERE text IS NOT NULL AND reviewed_at IS NOT NULL"""

# A stream's final result over the whole table equals the batch job's.
STREAMING_REVIEWS_PER_YEAR = REVIEWS_PER_YEAR
STREAMING_BUSINESS_SENTIMENT = BUSINESS_SENTIMENT_SCORES
STREAMING_TOP_BUSINESSES_BY_SENTIMENT = TOP_BUSINESSES_BY_SENTIMENT

CATEGORY_SENTIMENT = SENTIMENT.rstrip() + ",\n" + BUSINESS_ROWS + """,
cats AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id,
      regexp_replace(unnest(string_split(categories, ',')), '^WS+|WS+$', '', 'g') AS category
    FROM (SELECT business_id, any_value(categories) AS categories FROM business_rows
          GROUP BY business_id) b) c
  WHERE category <> '')
SELECT category, CAST(count(DISTINCT p.business_id) AS BIGINT) AS n_businesses,
  CAST(count(*) AS BIGINT) AS n_reviews, CAST(sum(polarity) AS BIGINT) AS total_polarity,
  sum(polarity) / count(*) AS mean_polarity
FROM pol p JOIN cats USING (business_id) GROUP BY category""".replace("WS", WS)

LATE_REVIEWS = """
WITH ordered AS (
  SELECT *, max(reviewed_at) OVER (ORDER BY row_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS newest_before
  FROM (SELECT *, row_number() OVER () AS row_index FROM (
    SELECT *, CASE WHEN us BETWEEN -62135596800000000 AND 253402300799999999
                   THEN make_timestamp(us) END AS reviewed_at
    FROM (SELECT *, TRY_CAST(trunc(TRY_CAST(regexp_replace(review_date, '^{ws}+|{ws}+$', '', 'g')
                                            AS DOUBLE) * 1000000) AS BIGINT) AS us
          FROM reviews WHERE NOT (review_id IS NOT DISTINCT FROM 'review_id'
            AND user_id IS NOT DISTINCT FROM 'user_id' AND business_id IS NOT DISTINCT FROM 'business_id'
            AND review_text IS NOT DISTINCT FROM 'review_text'
            AND review_date IS NOT DISTINCT FROM 'review_date')) a) b) c)
SELECT review_id, user_id, business_id, reviewed_at, newest_before,
  (epoch_us(newest_before) - epoch_us(reviewed_at)) / 86400000000.0 AS lateness_days
FROM ordered WHERE reviewed_at < newest_before""".replace("{ws}", WS)

EDITED_REVIEW_CHANGES = SENTIMENT + """
SELECT review_id, CAST(count(*) AS BIGINT) AS n_rows,
  min({'t': reviewed_at, 'p': polarity}).t AS first_reviewed_at,
  max({'t': reviewed_at, 'p': polarity}).t AS last_reviewed_at,
  min({'t': reviewed_at, 'p': polarity}).p AS first_polarity,
  max({'t': reviewed_at, 'p': polarity}).p AS last_polarity,
  max({'t': reviewed_at, 'p': polarity}).p - min({'t': reviewed_at, 'p': polarity}).p AS polarity_change
FROM pol WHERE reviewed_at IS NOT NULL
GROUP BY review_id HAVING min(reviewed_at) < max(reviewed_at)"""

FRIEND_SENTIMENT_AGREEMENT = SENTIMENT.rstrip() + ",\n" + EDGES + """,
user_mean AS (SELECT user_id, avg(polarity) AS mean_polarity FROM pol GROUP BY user_id),
listed AS (SELECT DISTINCT src_user_id AS user_id, dst_user_id AS friend_id FROM edges
           WHERE src_user_id <> dst_user_id),
friend_means AS (
  SELECT l.user_id, avg(u.mean_polarity) AS friends_mean
  FROM listed l JOIN user_mean u ON u.user_id = l.friend_id GROUP BY l.user_id)
SELECT CAST(count(*) AS BIGINT) AS n_users,
  CASE WHEN count(*) >= 2 AND var_pop(m.mean_polarity) > 0 AND var_pop(f.friends_mean) > 0
       THEN corr(m.mean_polarity, f.friends_mean) END AS pearson_r
FROM user_mean m JOIN friend_means f USING (user_id)"""

REVIEWER_SESSIONS = SENTIMENT + """,
dated AS (SELECT user_id, reviewed_at, polarity FROM pol WHERE reviewed_at IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(reviewed_at) OVER w IS NULL
                   OR epoch_us(reviewed_at) - epoch_us(lag(reviewed_at) OVER w) > 7 * 86400000000
              THEN 1 ELSE 0 END AS is_start
  FROM dated WINDOW w AS (PARTITION BY user_id ORDER BY reviewed_at)),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY reviewed_at, is_start DESC
                                ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged)
SELECT user_id, min(reviewed_at) AS session_start, max(reviewed_at) AS session_end,
  CAST(count(*) AS BIGINT) AS n_reviews, avg(polarity) AS mean_polarity
FROM numbered GROUP BY user_id, session"""

STREAMING_REVIEWER_SESSIONS = REVIEWER_SESSIONS

REVIEW_BURSTS = SENTIMENT + """,
once AS (
  SELECT tok.business_id, tok.user_id, tok.reviewed_at, epoch_us(tok.reviewed_at) AS us,
    any_value(polarity) AS polarity
  FROM tok JOIN pol USING (rid) WHERE tok.reviewed_at IS NOT NULL
  GROUP BY tok.review_id, tok.user_id, tok.business_id, tok.text, tok.reviewed_at),
counted AS (
  SELECT business_id, us,
    count(*) OVER (PARTITION BY business_id ORDER BY us
                   RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS in_week,
    count(*) OVER (PARTITION BY business_id ORDER BY us
                   RANGE BETWEEN 32054399999999 PRECEDING AND 604800000000 PRECEDING) AS before
  FROM once),
busy AS (SELECT DISTINCT business_id, us FROM counted WHERE in_week >= 3 AND 52 * in_week >= 3 * before),
steps AS (
  SELECT *, coalesce(us - lag(us) OVER (PARTITION BY business_id ORDER BY us) >= 604800000000, false) AS apart
  FROM busy),
bursts AS (
  SELECT business_id, burst, min(us) - 604800000000 AS after, max(us) AS until
  FROM (SELECT *, count_if(apart) OVER (PARTITION BY business_id ORDER BY us) AS burst FROM steps)
  GROUP BY business_id, burst)
SELECT b.business_id, min(reviewed_at) AS burst_start, max(reviewed_at) AS burst_end,
  CAST(count(*) AS BIGINT) AS n_reviews, count(DISTINCT user_id) AS n_reviewers, avg(polarity) AS mean_polarity
FROM bursts b JOIN once o ON o.business_id = b.business_id AND o.us > after AND o.us <= until
GROUP BY b.business_id, burst"""

BUSINESS_RATING_DRIFT = SENTIMENT.rstrip() + ",\n" + BUSINESS_ROWS + """,
pts AS (SELECT business_id, epoch_us(reviewed_at) / (365.25 * 86400000000) AS x,
               CAST(polarity AS DOUBLE) AS y
        FROM pol WHERE reviewed_at IS NOT NULL),
agg AS (SELECT business_id, count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx
        FROM pts GROUP BY business_id)
SELECT a.business_id, l.stars, CAST(a.n AS BIGINT) AS n_reviews,
  CASE WHEN a.n >= 2 AND a.vx > 0 THEN a.cxy / a.vx END AS polarity_slope
FROM agg a JOIN listed l USING (business_id) WHERE l.stars IS NOT NULL"""

FRIENDS = """friends AS (
  SELECT src_user_id AS u, dst_user_id AS f FROM edges WHERE src_user_id <> dst_user_id
  UNION SELECT dst_user_id, src_user_id FROM edges WHERE src_user_id <> dst_user_id)"""

FRIEND_SUGGESTIONS = _with(EDGES, FRIENDS) + """
SELECT user_id, suggested_user_id, n_common_friends, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_common_friends DESC, suggested_user_id) AS rank
  FROM (SELECT a.u AS user_id, b.u AS suggested_user_id, count(*) AS n_common_friends
        FROM friends a JOIN friends b ON a.f = b.f AND a.u <> b.u GROUP BY ALL) c
  WHERE NOT EXISTS (FROM friends x WHERE x.u = user_id AND x.f = suggested_user_id)) r
WHERE rank <= 10"""

BUSINESS_RECOMMENDATIONS = SENTIMENT.rstrip() + ",\n" + EDGES + ",\n" + FRIENDS + """
SELECT user_id, business_id, score, n_friends, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id) AS rank
  FROM (SELECT u AS user_id, business_id, CAST(sum(polarity) AS BIGINT) AS score, count(DISTINCT f) AS n_friends
        FROM friends JOIN pol ON pol.user_id = f GROUP BY ALL) c
  WHERE score > 0 AND NOT EXISTS (FROM pol x WHERE x.user_id = c.user_id AND x.business_id = c.business_id)) r
WHERE rank <= 10"""
