"""DuckDB statements that state what the retrieval jobs compute.

They run over the same Parquet tables registered as views under their table
names and serve as independent checks of the Spark jobs in the tests. The
shared parts (request intake, vector choice, cosine) are written once here
and combined into one statement per job.
"""

# Request intake: one row per query_id, JSON type checks of text and k.
INTAKE_CTE = """
req AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY received_at) AS _n FROM requests
  ) WHERE _n = 1
),
req_obj AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
  FROM req
),
req_typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(body, '$.text') END AS text_type,
    CASE WHEN is_obj THEN json_type(body, '$.k') END AS k_type
  FROM req_obj
),
intake AS (
  SELECT query_id, user_id, conv_id, ts, received_at,
    CASE WHEN text_type = 'VARCHAR' THEN json_extract_string(body, '$.text') END AS text,
    CASE WHEN NOT is_obj THEN NULL
         WHEN k_type IS NULL THEN 5
         WHEN k_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.k')::VARCHAR AS INTEGER)
         WHEN k_type = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.k'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(body, '$.k') AS INTEGER)
    END AS k,
    is_obj
  FROM req_typed
),
intake_checked AS (
  SELECT query_id, user_id, conv_id, ts, received_at,
    CASE WHEN is_obj THEN text END AS text,
    k,
    CASE WHEN NOT is_obj THEN 'bad_json' WHEN text IS NULL THEN 'bad_text'
         WHEN k IS NULL OR k < 0 THEN 'bad_k' END AS reason
  FROM intake
),
valid AS (SELECT * FROM intake_checked WHERE reason IS NULL)
"""

# Latest usable item vector per catalogue item, and usable query vectors.
VECTORS_CTE = """
usable_tv AS (
  SELECT item_id, embedding, built_at FROM track_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = 32
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
),
item_vec AS (
  SELECT item_id, arg_max(embedding, built_at)::DOUBLE[] AS emb FROM usable_tv
  WHERE item_id IN (SELECT item_id FROM tracks) GROUP BY item_id
),
query_vec AS (
  SELECT query_id, any_value(embedding)::DOUBLE[] AS emb FROM query_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = 32
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
  GROUP BY query_id
)
"""


def cosine_raw(a: str, b: str) -> str:
    """Cosine of two double lists, 0 when a norm is 0."""
    norms = f"(sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b})))"
    return f"(CASE WHEN {norms} = 0 THEN 0.0 ELSE list_dot_product({a}, {b}) / {norms} END)"


def cosine(a: str, b: str) -> str:
    """``cosine_raw`` rounded to 6 places."""
    return f"round({cosine_raw(a, b)}, 6)"


PAIRS_CTE = f"""
pairs AS (
  SELECT v.query_id, v.k, i.item_id, {cosine('q.emb', 'i.emb')} AS score
  FROM valid v JOIN query_vec q USING (query_id), item_vec i
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, item_id) AS rank FROM pairs
),
hit AS (SELECT query_id, rank, item_id, score FROM ranked WHERE rank <= k)
"""

RECOMMEND_HITS_SQL = f"""
WITH {INTAKE_CTE}, {VECTORS_CTE}, {PAIRS_CTE}
SELECT h.query_id, h.rank::INTEGER AS rank, h.item_id, h.score, t.track_name, t.category
FROM hit h JOIN tracks t USING (item_id)
"""

# Unicode white space plus the byte-order mark, spelled out for RE2.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_WS_ONLY = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def utc_day(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(epoch_us({col}) // 86400000000 AS INTEGER))"


def canonical(col: str) -> str:
    """Display group of a raw category, as the client maps it."""
    return (
        f"CASE lower({col}) WHEN 'music' THEN 'music' WHEN 'movies' THEN 'movies' "
        "WHEN 'movie' THEN 'movies' WHEN 'books' THEN 'books' WHEN 'book' THEN 'books' "
        "WHEN 'games' THEN 'games' WHEN 'gaming' THEN 'games' WHEN 'e-commerce' THEN 'shopping' "
        "WHEN 'shopping' THEN 'shopping' WHEN 'products' THEN 'shopping' WHEN 'food' THEN 'food' "
        "WHEN 'restaurants' THEN 'food' ELSE 'discover' END"
    )


def first_set(*cols: str, default: str = "NULL") -> str:
    parts = " ".join(f"WHEN {c} IS NOT NULL AND {c} <> '' THEN {c}" for c in cols)
    return f"CASE {parts} ELSE {default} END"


def _usable(col: str) -> str:
    return (
        f"({col} IS NOT NULL AND len({col}) = 32 AND list_bool_and(list_transform({col}, "
        "lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))))"
    )


def _unit(col: str) -> str:
    return (
        f"list_transform({col}::DOUBLE[], lambda x: CASE WHEN list_dot_product({col}::DOUBLE[], "
        f"{col}::DOUBLE[]) = 0 THEN 0.0 ELSE x / sqrt(list_dot_product({col}::DOUBLE[], {col}::DOUBLE[])) END)"
    )


def _terms(col: str) -> str:
    return f"list_filter(regexp_split_to_array(lower({col}), '[^a-z0-9]+'), lambda t: t <> '')"


REQUEST_INTAKE_SQL = f"""
WITH {INTAKE_CTE}
SELECT query_id, user_id, conv_id, ts, received_at, text, k, reason IS NULL AS valid, reason
FROM intake_checked
"""

CLEAN_ITEM_VECTORS_SQL = f"""
WITH v AS (
  SELECT item_id, arg_max(embedding, built_at) AS e, max(built_at) AS built_at FROM track_vectors
  WHERE {_usable('embedding')} AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
    AND item_id IN (SELECT item_id FROM tracks)
  GROUP BY item_id
)
SELECT item_id, {_unit('e')} AS embedding, sqrt(list_dot_product(e::DOUBLE[], e::DOUBLE[])) AS norm, built_at
FROM v
"""

UNIT_QUERY_VECTORS_SQL = f"""
WITH v AS (SELECT query_id, any_value(embedding) AS e FROM query_vectors WHERE {_usable('embedding')} GROUP BY query_id)
SELECT query_id, {_unit('e')} AS embedding, sqrt(list_dot_product(e::DOUBLE[], e::DOUBLE[])) AS norm FROM v
"""

VECTOR_ALIGNMENT_REPORT_SQL = f"""
WITH latest AS (SELECT item_id, arg_max_null(embedding, built_at) AS e FROM track_vectors GROUP BY item_id),
checked AS (
  SELECT l.item_id, len(l.e) AS length,
    CASE WHEN l.e IS NULL THEN 'null_vector'
         WHEN len(l.e) <> 32 THEN 'wrong_length'
         WHEN NOT list_bool_and(list_transform(l.e, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))) THEN 'non_finite'
         WHEN list_bool_and(list_transform(l.e, lambda x: x = 0)) THEN 'zero_vector'
         WHEN abs(sqrt(list_dot_product(l.e::DOUBLE[], l.e::DOUBLE[])) - 1) > 0.001 THEN 'not_unit' END AS reason
  FROM latest l WHERE l.item_id IN (SELECT item_id FROM tracks)
)
SELECT item_id, 'no_vector' AS reason, NULL::INTEGER AS length FROM tracks
WHERE item_id NOT IN (SELECT item_id FROM track_vectors)
UNION ALL
SELECT DISTINCT item_id, 'unknown_item', NULL::INTEGER FROM track_vectors
WHERE item_id NOT IN (SELECT item_id FROM tracks)
UNION ALL
SELECT item_id, reason, CASE WHEN reason = 'null_vector' THEN NULL ELSE length END::INTEGER FROM checked WHERE reason IS NOT NULL
"""

SERVING_SNAPSHOT_SQL = f"""
WITH v AS (
  SELECT item_id, arg_max(embedding, built_at) AS e FROM track_vectors
  WHERE {_usable('embedding')} AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
  GROUP BY item_id
)
SELECT t.item_id, t.track_name, {canonical('t.category')} AS category, {_unit('v.e')} AS unit
FROM tracks t JOIN v USING (item_id)
"""

DUPLICATE_ITEM_VECTORS_SQL = f"""
WITH v AS (
  SELECT item_id, arg_max(embedding, built_at) AS e FROM track_vectors
  WHERE {_usable('embedding')} AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
    AND item_id IN (SELECT item_id FROM tracks)
  GROUP BY item_id
)
SELECT min(item_id) AS first_item, list_sort(list(item_id)) AS items, count(*)::INTEGER AS size
FROM v GROUP BY e HAVING count(*) >= 2
"""

STALE_QUERY_VECTORS_SQL = f"""
WITH {INTAKE_CTE},
qv AS (SELECT query_id, any_value(embedding) AS e FROM query_vectors GROUP BY query_id)
SELECT v.query_id, v.text,
  CASE WHEN q.query_id IS NULL THEN 'missing' WHEN q.e IS NULL THEN 'null_vector'
       WHEN len(q.e) <> 32 THEN 'wrong_length' ELSE 'non_finite' END AS reason
FROM valid v LEFT JOIN qv q USING (query_id)
WHERE q.query_id IS NULL OR NOT {_usable('q.e')}
"""

_HITS = f"WITH {INTAKE_CTE}, {VECTORS_CTE}, {PAIRS_CTE}"

COSINE_SCORES_SQL = f"""
WITH {INTAKE_CTE}, {VECTORS_CTE}
SELECT v.query_id, i.item_id, {cosine('q.emb', 'i.emb')} AS score
FROM valid v JOIN query_vec q USING (query_id), item_vec i
"""

BATCH_RECOMMEND_SQL = f"""
{_HITS},
nested AS (
  SELECT h.query_id, list(struct_pack(rank := h.rank::INTEGER, item_id := h.item_id,
    track_name := t.track_name, score := h.score) ORDER BY h.rank) AS recs
  FROM hit h JOIN tracks t USING (item_id) GROUP BY h.query_id
)
SELECT i.query_id,
  CASE WHEN i.reason IS NULL THEN i.text END AS query,
  CASE WHEN i.reason IS NULL THEN i.k END AS k,
  CASE WHEN i.reason IS NOT NULL THEN 'invalid' WHEN q.query_id IS NULL THEN 'error'
       WHEN n.recs IS NULL THEN 'empty' ELSE 'ok' END AS status,
  coalesce(CASE WHEN i.reason IS NULL THEN n.recs END, []) AS recommendations
FROM intake_checked i LEFT JOIN query_vec q USING (query_id) LEFT JOIN nested n USING (query_id)
"""

RECOMMEND_RESPONSES_SQL = f"""
{_HITS},
nested AS (
  SELECT h.query_id, list(struct_pack(track_name := t.track_name) ORDER BY h.rank) AS recs,
    list(t.category ORDER BY h.rank)[1] AS first_category
  FROM hit h JOIN tracks t USING (item_id) GROUP BY h.query_id
)
SELECT i.query_id,
  CASE WHEN i.reason IS NULL THEN i.text END AS query,
  CASE WHEN i.reason IS NOT NULL THEN 'invalid' WHEN q.query_id IS NULL THEN 'error'
       WHEN n.recs IS NULL THEN 'empty' ELSE 'ok' END AS status,
  CASE WHEN i.reason IS NULL AND n.recs IS NOT NULL THEN {canonical('n.first_category')} END AS category,
  coalesce(CASE WHEN i.reason IS NULL THEN n.recs END, []) AS recommendations
FROM intake_checked i LEFT JOIN query_vec q USING (query_id) LEFT JOIN nested n USING (query_id)
"""

CATEGORY_RECOMMEND_SQL = f"""
WITH {INTAKE_CTE}, {VECTORS_CTE},
scored AS (
  SELECT v.query_id, v.k, i.item_id, {canonical('t.category')} AS category, {cosine('q.emb', 'i.emb')} AS score
  FROM valid v JOIN query_vec q USING (query_id), item_vec i JOIN tracks t USING (item_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id, category ORDER BY score DESC, item_id) AS rank FROM scored
)
SELECT query_id, category, rank::INTEGER AS rank, item_id, score FROM ranked WHERE rank <= k
"""

SIMILAR_ITEMS_SQL = f"""
WITH {VECTORS_CTE},
scored AS (
  SELECT a.item_id, b.item_id AS neighbour_id, {cosine('a.emb', 'b.emb')} AS score
  FROM item_vec a JOIN item_vec b ON a.item_id <> b.item_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, neighbour_id) AS rank FROM scored)
SELECT item_id, rank::INTEGER AS rank, neighbour_id, score FROM ranked WHERE rank <= 10
"""

SELF_RETRIEVAL_CHECK_SQL = f"""
WITH {VECTORS_CTE},
scored AS (
  SELECT a.item_id AS q, b.item_id AS i, {cosine('a.emb', 'b.emb')} AS score
  FROM item_vec a, item_vec b WHERE NOT list_bool_and(list_transform(a.emb, lambda x: x = 0))
),
own AS (SELECT q, score AS own FROM scored WHERE q = i)
SELECT s.q AS item_id,
  (1 + count(*) FILTER (WHERE s.score > o.own OR (s.score = o.own AND s.i < s.q)))::INTEGER AS own_rank,
  (count(*) FILTER (WHERE s.score = o.own AND s.i <> s.q))::INTEGER AS twin_count
FROM scored s JOIN own o USING (q) GROUP BY s.q
"""

RECOMMEND_COVERAGE_SQL = f"""
{_HITS},
g AS (SELECT i.item_id, {canonical('t.category')} AS category FROM item_vec i JOIN tracks t USING (item_id)),
per_item AS (SELECT item_id, count(*) AS n FROM hit GROUP BY item_id)
SELECT category, count(*) AS items, count(n) AS recommended, count(n) / count(*) AS share,
  coalesce(sum(n), 0)::BIGINT AS hits
FROM g LEFT JOIN per_item USING (item_id) GROUP BY category
"""

POPULAR_RECOMMENDED_ITEMS_SQL = f"""
{_HITS},
c AS (SELECT item_id, count(*) AS times, count(*) FILTER (WHERE rank = 1) AS firsts FROM hit GROUP BY item_id),
r AS (SELECT *, row_number() OVER (ORDER BY times DESC, item_id) AS position FROM c)
SELECT position::INTEGER AS position, item_id, t.track_name, times, firsts
FROM r JOIN tracks t USING (item_id) WHERE position <= 100
"""

RECOMMEND_WITH_CARDS_SQL = f"""
{_HITS}
SELECT h.query_id, h.rank::INTEGER AS rank, h.item_id,
  {first_set('t.track_name', default="'Untitled'")} AS title,
  {first_set('t.overview', 't.artist', default="''")} AS description,
  {first_set('t.img', default="''")} AS image,
  {first_set('t.url')} AS link,
  CASE WHEN t.category IS NOT NULL AND t.category <> '' THEN upper(substr(t.category, 1, 1)) || substr(t.category, 2) END AS label
FROM hit h JOIN tracks t USING (item_id)
"""

RECOMMEND_DIVERSITY_SQL = f"""
{_HITS},
g AS (SELECT h.query_id, {canonical('t.category')} AS category, count(*) AS n FROM hit h JOIN tracks t USING (item_id) GROUP BY ALL)
SELECT query_id, sum(n)::INTEGER AS hits, count(*)::INTEGER AS groups, max(n) / sum(n) AS top_share FROM g GROUP BY query_id
"""

OPEN_CARD_ATTRIBUTION_SQL = f"""
{_HITS},
e AS (SELECT DISTINCT ON (event_id) * FROM ui_events)
SELECT e.event_id, e.query_id, e.item_id, e.rank AS shown_rank, h.rank IS NOT NULL AS in_hits, h.rank::INTEGER AS hit_rank
FROM e LEFT JOIN hit h ON h.query_id = e.query_id AND h.item_id = e.item_id
WHERE replace(lower(e.action), '-', '_') = 'open_card' AND e.query_id IS NOT NULL AND e.item_id IS NOT NULL
"""

_MSG = "m AS (SELECT DISTINCT ON (conv_id, seq) * FROM messages)"

BLANK_MESSAGE_FILTER_SQL = f"""
WITH {_MSG}
SELECT conv_id, seq, user_id, ts, type, text FROM m
WHERE NOT (type = 'user' AND (text IS NULL OR regexp_full_match(text, '{_WS}*')))
"""

ANSWER_STATUS_SQL = f"""
WITH {_MSG}
SELECT conv_id, seq, coalesce(len(items), 0)::INTEGER AS n_cards,
  CASE WHEN coalesce(len(items), 0) >= 1 THEN 'ok' ELSE 'empty' END AS status, category
FROM m WHERE type = 'ai'
"""

ANSWER_STATUS_DAILY_SQL = f"""
WITH {_MSG}
SELECT {utc_day('ts')} AS day, CASE WHEN coalesce(len(items), 0) >= 1 THEN 'ok' ELSE 'empty' END AS status,
  count(*) AS answers, count(DISTINCT conv_id) AS conversations
FROM m WHERE type = 'ai' GROUP BY ALL
"""

CANONICAL_CATEGORY_SQL = f"""
WITH raw AS (
  SELECT category AS raw FROM tracks UNION SELECT category FROM track_updates UNION SELECT category FROM messages
)
SELECT raw, {canonical('raw')} AS category FROM raw
"""

CATEGORY_LABEL_SQL = f"""
WITH {_MSG}
SELECT conv_id, seq, upper(substr(category, 1, 1)) || substr(category, 2) AS label, {canonical('category')} AS "group"
FROM m WHERE type = 'ai' AND category IS NOT NULL AND category <> ''
"""

RESULT_CARDS_SQL = f"""
WITH {_MSG},
c AS (SELECT conv_id, seq, unnest(range(1, len(items) + 1)) AS position, unnest(items) AS card FROM m WHERE type = 'ai')
SELECT conv_id, seq, position::INTEGER AS position,
  {first_set('card.title', 'card.track_name', default="'Untitled'")} AS title,
  {first_set('card."desc"', 'card.overview', 'card.artist', default="''")} AS description,
  {first_set('card.img', 'card.poster', 'card.image_url', default="''")} AS image,
  {first_set('card.url')} AS link
FROM c
"""

_NEIGHBOURS = f"""{_MSG},
n AS (
  SELECT *, lag(type) OVER w AS prev_type, lead(type) OVER w AS next_type, lead(seq) OVER w AS next_seq,
    lead(ts) OVER w AS next_ts, lead(coalesce(len(items), 0)) OVER w AS next_items
  FROM m WINDOW w AS (PARTITION BY conv_id ORDER BY seq)
)"""

TURN_PAIRS_SQL = f"""
WITH {_NEIGHBOURS}
SELECT conv_id, seq AS question_seq, text AS question,
  CASE WHEN next_type = 'ai' THEN next_seq END AS answer_seq,
  CASE WHEN next_type = 'ai' THEN next_items END::INTEGER AS n_items
FROM n WHERE type = 'user'
UNION ALL
SELECT conv_id, NULL, NULL, seq, coalesce(len(items), 0)::INTEGER FROM n
WHERE type = 'ai' AND (prev_type IS NULL OR prev_type <> 'user')
"""

CONVERSATION_STATS_SQL = f"""
WITH {_NEIGHBOURS}
SELECT conv_id, min(user_id) AS user_id,
  count(*) FILTER (WHERE type = 'user') AS questions,
  count(*) FILTER (WHERE type = 'user' AND next_type = 'ai') AS answered,
  count(*) FILTER (WHERE type = 'ai' AND coalesce(len(items), 0) = 0) AS empty_answers,
  count(*) FILTER (WHERE type = 'ai' AND (prev_type IS NULL OR prev_type = 'ai')) AS orphans,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM n GROUP BY conv_id
"""

CONVERSATION_TRANSCRIPTS_SQL = f"""
WITH {_MSG}
SELECT conv_id, list(struct_pack(seq := seq, type := type, text := text,
  titles := CASE WHEN type = 'ai' THEN coalesce(list_transform(items, lambda c:
    CASE WHEN c.title IS NOT NULL AND c.title <> '' THEN c.title
         WHEN c.track_name IS NOT NULL AND c.track_name <> '' THEN c.track_name ELSE 'Untitled' END), []) END
  ) ORDER BY seq) AS turns
FROM m GROUP BY conv_id
"""

ANSWER_LATENCY_DAILY_SQL = f"""
WITH {_NEIGHBOURS},
p AS (SELECT {utc_day('ts')} AS day, (epoch_us(next_ts) - epoch_us(ts)) / 1e6 AS latency FROM n
      WHERE type = 'user' AND next_type = 'ai')
SELECT day, count(*) AS pairs, quantile_disc(latency, 0.5) AS p50, quantile_disc(latency, 0.95) AS p95,
  count(*) FILTER (WHERE latency < 0) AS negative
FROM p GROUP BY day
"""

CHAT_LOG_BUILD_SQL = f"""
{_HITS},
cnt AS (SELECT query_id, count(*) AS n FROM hit GROUP BY query_id),
kept AS (
  SELECT i.query_id, i.conv_id, i.ts, i.text,
    CASE WHEN q.query_id IS NULL THEN 'error' WHEN c.n IS NULL THEN 'empty' ELSE 'ok' END AS status,
    coalesce(c.n, 0) AS n
  FROM valid i LEFT JOIN query_vec q USING (query_id) LEFT JOIN cnt c USING (query_id)
  WHERE NOT regexp_full_match(i.text, '{_WS}*')
),
rows AS (
  SELECT conv_id, query_id, ts, 0 AS side, 'user' AS type, text, NULL::INTEGER AS n_items, NULL AS status FROM kept
  UNION ALL
  SELECT conv_id, query_id, ts, 1, 'ai', NULL, n::INTEGER, status FROM kept
)
SELECT conv_id, (row_number() OVER (PARTITION BY conv_id ORDER BY ts, query_id, side) - 1)::BIGINT AS position,
  query_id, type, text, n_items, status
FROM rows
"""


def _catalog_sql(as_of: str | None) -> str:
    cond = f"WHERE changed_at <= TIMESTAMPTZ '{as_of}'" if as_of else ""
    return f"""
WITH u AS (SELECT * FROM (SELECT DISTINCT ON (update_id) * FROM track_updates) {cond}),
last AS (
  SELECT item_id, arg_max(struct_pack(op := op, changed_at := changed_at, track_name := track_name,
    artist := artist, category := category, overview := overview), (changed_at, update_id)) AS l,
    min(changed_at) FILTER (WHERE op = 'upsert') AS first_upsert
  FROM u GROUP BY item_id
)
SELECT coalesce(t.item_id, u.item_id) AS item_id,
  CASE WHEN u.l.op = 'upsert' THEN u.l.track_name ELSE t.track_name END AS track_name,
  CASE WHEN u.l.op = 'upsert' THEN u.l.artist ELSE t.artist END AS artist,
  CASE WHEN u.l.op = 'upsert' THEN u.l.category ELSE t.category END AS category,
  CASE WHEN u.l.op = 'upsert' THEN u.l.overview ELSE t.overview END AS overview,
  t.img, t.url, coalesce(t.added_at, u.first_upsert) AS added_at, u.l.changed_at AS updated_at
FROM tracks t FULL OUTER JOIN last u USING (item_id)
WHERE (u.item_id IS NULL AND t.item_id IS NOT NULL) OR u.l.op = 'upsert'
"""


CATALOG_CURRENT_SQL = _catalog_sql(None)
CATALOG_AS_OF_SQL = _catalog_sql("2026-11-15 00:00:00+00")

CATALOG_CHANGE_DAILY_SQL = f"""
WITH u AS (SELECT DISTINCT ON (update_id) *, {utc_day('changed_at')} AS day FROM track_updates),
d AS (SELECT day, count(*) FILTER (WHERE op = 'upsert') AS upserts, count(*) FILTER (WHERE op = 'delete') AS deletes,
      count(DISTINCT item_id) AS items FROM u GROUP BY day),
n AS (SELECT day, count(*) AS new_items FROM (
        SELECT item_id, arg_min(day, (changed_at, update_id)) AS day FROM u
        WHERE item_id NOT IN (SELECT item_id FROM tracks) GROUP BY item_id) GROUP BY day)
SELECT d.day, upserts, deletes, items, coalesce(new_items, 0) AS new_items FROM d LEFT JOIN n USING (day)
"""

CATALOG_VALIDATION_SQL = f"""
SELECT item_id, 'title_null' AS issue, NULL AS value FROM tracks WHERE track_name IS NULL
UNION ALL SELECT item_id, 'title_blank', track_name FROM tracks WHERE regexp_full_match(track_name, '{_WS_ONLY}*')
UNION ALL SELECT item_id, 'title_padded', track_name FROM tracks
  WHERE NOT regexp_full_match(track_name, '{_WS_ONLY}*')
    AND (regexp_matches(track_name, '^{_WS_ONLY}') OR regexp_matches(track_name, '{_WS_ONLY}$'))
UNION ALL SELECT item_id, 'category_unmapped', category FROM tracks
  WHERE category IS NOT NULL AND category <> '' AND lower(category) NOT IN
    ('music', 'movies', 'movie', 'books', 'book', 'games', 'gaming', 'e-commerce', 'shopping', 'products', 'food', 'restaurants')
UNION ALL SELECT item_id, 'overview_long', overview FROM tracks WHERE length(overview) > 10000
"""

STALE_ITEM_VECTORS_SQL = f"""
WITH cur AS ({CATALOG_CURRENT_SQL}),
v AS (SELECT item_id, max(built_at) AS built_at FROM track_vectors WHERE {_usable('embedding')} GROUP BY item_id)
SELECT c.item_id, CASE WHEN v.built_at IS NULL THEN 'no_vector' ELSE 'changed_after_build' END AS reason,
  c.updated_at, v.built_at
FROM cur c LEFT JOIN v USING (item_id)
WHERE v.built_at IS NULL OR c.updated_at > v.built_at
"""

_EV = "e AS (SELECT *, replace(lower(action), '-', '_') AS act FROM (SELECT DISTINCT ON (event_id) * FROM ui_events))"

SEEN_ITEMS_SQL = f"""
WITH {_EV}
SELECT user_id, item_id, count(*) FILTER (WHERE act = 'open_card') AS opens, count(*) FILTER (WHERE act = 'like') AS likes,
  count(*) FILTER (WHERE act = 'dismiss') AS dismisses, min(ts) AS first_ts, max(ts) AS last_ts
FROM e WHERE item_id IS NOT NULL GROUP BY user_id, item_id
"""

ITEM_ENGAGEMENT_SQL = f"""
WITH {_EV},
c AS (SELECT item_id, count(*) FILTER (WHERE act = 'open_card') AS opens, count(*) FILTER (WHERE act = 'like') AS likes,
      count(*) FILTER (WHERE act = 'dismiss') AS dismisses, count(DISTINCT user_id) AS users
      FROM e WHERE act IN ('open_card', 'like', 'dismiss') GROUP BY item_id)
SELECT t.item_id, coalesce(opens, 0) AS opens, coalesce(likes, 0) AS likes, coalesce(dismisses, 0) AS dismisses,
  coalesce(users, 0) AS users, CASE WHEN opens > 0 THEN likes / opens END AS like_rate
FROM tracks t LEFT JOIN c USING (item_id)
"""

OPEN_RANK_PROFILE_SQL = f"""
WITH {_EV},
c AS (SELECT rank, count(*) AS opens, count(DISTINCT user_id) AS users FROM e
      WHERE act = 'open_card' AND rank IS NOT NULL GROUP BY rank)
SELECT rank, opens, users, opens / sum(opens) OVER () AS share FROM c
"""

TRENDING_ITEMS_SQL = f"""
WITH {_EV},
c AS (SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, item_id, count(*) AS engagements
      FROM e WHERE act IN ('open_card', 'like') AND item_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY engagements DESC, item_id) AS rank FROM c)
SELECT hour, rank::INTEGER AS rank, item_id, engagements FROM r WHERE rank <= 10
"""

CONVERSATION_SEGMENTS_SQL = f"""
WITH {_EV}
SELECT event_id, user_id, ts, action,
  count(*) FILTER (WHERE act = 'new_chat') OVER (PARTITION BY user_id ORDER BY ts, event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
FROM e
"""

SESSION_CONVERSATIONS_SQL = f"""
WITH {_EV},
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(ts) AS start, max(ts) AS last_ts, count(*) AS events, count(*) FILTER (WHERE lower(action) = 'send') AS sends
FROM n GROUP BY user_id, sid
"""

USER_TASTE_VECTORS_SQL = f"""
WITH {_EV}, {VECTORS_CTE},
touched AS (SELECT DISTINCT user_id, item_id FROM e WHERE act IN ('open_card', 'like') AND item_id IS NOT NULL),
x AS (SELECT t.user_id, t.item_id, unnest(range(32)) AS pos, unnest(i.emb) AS v FROM touched t JOIN item_vec i USING (item_id)),
m AS (SELECT user_id, pos, avg(v) AS m, count(*) AS n FROM x GROUP BY user_id, pos)
SELECT user_id, list(m ORDER BY pos) AS taste, max(n) AS items FROM m GROUP BY user_id
"""

PERSONAL_RECOMMEND_SQL = f"""
WITH taste AS ({USER_TASTE_VECTORS_SQL}), {_EV}, {VECTORS_CTE},
seen AS (SELECT DISTINCT user_id, item_id FROM e WHERE act IN ('open_card', 'like', 'dismiss') AND item_id IS NOT NULL),
s AS (SELECT u.user_id, i.item_id, {cosine('u.taste', 'i.emb')} AS score FROM taste u, item_vec i
      WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_id = u.user_id AND seen.item_id = i.item_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM s)
SELECT user_id, rank::INTEGER AS rank, item_id, score FROM r WHERE rank <= 10
"""

DAILY_USAGE_SQL = f"""
WITH {INTAKE_CTE}
SELECT {utc_day('ts')} AS day, count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS valid,
  count(DISTINCT user_id) AS users, count(DISTINCT conv_id) AS conversations
FROM intake_checked GROUP BY ALL
"""

LATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (query_id) * FROM requests)
SELECT query_id, user_id, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM r WHERE epoch_us(received_at) - epoch_us(ts) > 300000000
"""

TRENDING_REQUESTS_SQL = f"""
WITH {INTAKE_CTE},
k AS (SELECT {utc_day('ts')} AS day, lower(regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g')) AS key, user_id FROM valid),
c AS (SELECT day, key, count(*) AS requests, count(DISTINCT user_id) AS users FROM k WHERE key <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, key COLLATE "binary") AS rank FROM c)
SELECT day, rank::INTEGER AS rank, key, requests, users FROM r WHERE rank <= 20
"""

_ITEM_TERMS = f"""it AS (
  SELECT item_id, unnest({_terms("coalesce(track_name, '') || ' ' || coalesce(overview, '')")}) AS term FROM tracks
),
tf AS (SELECT item_id, term, count(*) AS tf FROM it GROUP BY ALL),
inorm AS (SELECT item_id, sqrt(sum(tf * tf)) AS norm FROM tf GROUP BY item_id)"""

BUILD_TERM_INDEX_SQL = f"""
WITH {_ITEM_TERMS},
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT term, item_id, tf::INTEGER AS tf, tf / norm AS weight, df FROM tf JOIN inorm USING (item_id) JOIN df USING (term)
"""

TEXT_RECOMMEND_SQL = f"""
WITH {INTAKE_CTE}, {_ITEM_TERMS},
qt AS (SELECT query_id, unnest({_terms('text')}) AS term FROM valid),
qtf AS (SELECT query_id, term, count(*) AS tf FROM qt GROUP BY ALL),
qnorm AS (SELECT query_id, sqrt(sum(tf * tf)) AS norm FROM qtf GROUP BY query_id),
dot AS (SELECT q.query_id, i.item_id, sum(q.tf * i.tf) AS d FROM qtf q JOIN tf i USING (term) GROUP BY ALL),
s AS (SELECT d.query_id, d.item_id, round(d.d / (qn.norm * n.norm), 6) AS score
      FROM dot d JOIN qnorm qn USING (query_id) JOIN inorm n USING (item_id)),
r AS (SELECT s.*, v.k, row_number() OVER (PARTITION BY s.query_id ORDER BY score DESC, item_id) AS rank
      FROM s JOIN valid v USING (query_id))
SELECT query_id, rank::INTEGER AS rank, item_id, score FROM r WHERE rank <= k
"""


def _hashed(col: str) -> str:
    return f"""list_transform(range(384), lambda b: len(list_filter(list_transform({_terms(col)},
      lambda t: (('0x' || substr(md5(t), 1, 8))::BIGINT % 384)), lambda x: x = b)))"""


HASHED_TEXT_VECTORS_SQL = f"""
WITH c AS (SELECT item_id, {_hashed("coalesce(track_name, '') || ' ' || coalesce(overview, '')")} AS counts,
  len({_terms("coalesce(track_name, '') || ' ' || coalesce(overview, '')")}) AS n_terms FROM tracks)
SELECT item_id, {_unit('counts')} AS embedding, n_terms::INTEGER AS n_terms FROM c
"""

HASHED_RECOMMEND_SQL = f"""
WITH {INTAKE_CTE},
iv AS (SELECT item_id, {_hashed("coalesce(track_name, '') || ' ' || coalesce(overview, '')")}::DOUBLE[] AS e FROM tracks),
qv AS (SELECT query_id, k, {_hashed('text')}::DOUBLE[] AS e FROM valid),
s AS (SELECT q.query_id, q.k, i.item_id, {cosine('q.e', 'i.e')} AS score FROM qv q, iv i),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, item_id) AS rank FROM s)
SELECT query_id, rank::INTEGER AS rank, item_id, score FROM r WHERE rank <= k
"""


SESSION_FUNNEL_SQL = f"""
WITH {_EV},
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(ts) AS start,
  count(*) FILTER (WHERE act = 'send') AS sends, count(*) FILTER (WHERE act = 'open_card') AS opens,
  count(*) FILTER (WHERE act = 'like') AS likes, count(*) FILTER (WHERE act = 'dismiss') AS dismisses,
  count(*) FILTER (WHERE act = 'new_chat') AS resets,
  coalesce(max(epoch_us(ts)) FILTER (WHERE act IN ('open_card', 'like')) > min(epoch_us(ts)) FILTER (WHERE act = 'send'), false) AS engaged_after_send
FROM n GROUP BY user_id, sid
"""

CATEGORY_ENGAGEMENT_SQL = f"""
WITH {_EV}
SELECT {canonical('t.category')} AS category,
  count(*) FILTER (WHERE act = 'open_card') AS opens, count(*) FILTER (WHERE act = 'like') AS likes,
  count(*) FILTER (WHERE act = 'dismiss') AS dismisses, count(DISTINCT e.user_id) AS users,
  CASE WHEN count(*) FILTER (WHERE act = 'open_card') > 0
       THEN count(*) FILTER (WHERE act = 'like') / count(*) FILTER (WHERE act = 'open_card') END AS like_rate
FROM e JOIN tracks t USING (item_id) WHERE act IN ('open_card', 'like', 'dismiss') GROUP BY 1
"""

REQUEST_DELAY_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (query_id) *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM requests)
SELECT {utc_day('ts')} AS day, count(*) AS requests, quantile_disc(delay, 0.5) AS p50,
  quantile_disc(delay, 0.95) AS p95, count(*) FILTER (WHERE delay > 300) AS late
FROM r GROUP BY 1
"""

CATEGORY_CLICK_THROUGH_SQL = f"""
WITH {_EV},
s AS (SELECT DISTINCT query_id, rank, item_id FROM card_views WHERE item_id IS NOT NULL),
o AS (SELECT DISTINCT query_id, rank, item_id, 1 AS opened FROM e WHERE act = 'open_card')
SELECT {canonical('t.category')} AS category, s.rank, count(*) AS shown, count(o.opened) AS opened, count(o.opened) / count(*) AS share
FROM s LEFT JOIN o USING (query_id, rank, item_id) LEFT JOIN tracks t ON t.item_id = s.item_id GROUP BY 1, 2
"""

_AFTER_SQL = RECOMMEND_HITS_SQL.replace("WITH ", "WITH tracks AS (SELECT * FROM newest), ", 1)

CATALOG_CHANGE_IMPACT_SQL = f"""
WITH newest AS MATERIALIZED ({CATALOG_CURRENT_SQL}), b AS ({RECOMMEND_HITS_SQL}), a AS ({_AFTER_SQL})
SELECT query_id, item_id, b.rank AS rank_before, a.rank AS rank_after, b.track_name AS title_before, a.track_name AS title_after
FROM b FULL OUTER JOIN a USING (query_id, item_id)
WHERE b.rank IS DISTINCT FROM a.rank OR b.track_name IS DISTINCT FROM a.track_name
"""

RETRIEVAL_EVALUATION_SQL = f"""
WITH {INTAKE_CTE}, {_EV},
relevant AS (
  SELECT DISTINCT e.query_id, e.item_id FROM e JOIN valid v ON v.query_id = e.query_id AND v.k >= 1
  WHERE act IN ('open_card', 'like') AND e.item_id IN (SELECT item_id FROM tracks)
),
answers AS (
  SELECT 'vectors' AS method, query_id, item_id, rank FROM ({RECOMMEND_HITS_SQL})
  UNION ALL SELECT 'terms', query_id, item_id, rank FROM ({TEXT_RECOMMEND_SQL})
  UNION ALL SELECT 'hashed', query_id, item_id, rank FROM ({HASHED_RECOMMEND_SQL})
),
judged AS (
  SELECT m.method, r.query_id, count(a.rank) / count(*) AS recall, coalesce(1 / min(a.rank), 0) AS reciprocal
  FROM relevant r, (VALUES ('vectors'), ('terms'), ('hashed')) m(method)
  LEFT JOIN answers a ON a.method = m.method AND a.query_id = r.query_id AND a.item_id = r.item_id
  GROUP BY ALL
)
SELECT m.method, count(query_id) AS requests, avg(recall) AS recall, avg((recall > 0)::INTEGER) AS hit_rate, avg(reciprocal) AS mrr
FROM (VALUES ('vectors'), ('terms'), ('hashed')) m(method) LEFT JOIN judged USING (method) GROUP BY m.method
"""

_ENGAGED = """engaged AS (SELECT user_id, item_id, min(ts) AS ts FROM e WHERE act IN ('open_card', 'like') AND item_id IS NOT NULL GROUP BY ALL)"""

CO_ENGAGED_ITEMS_SQL = f"""
WITH {_EV}, {_ENGAGED},
known AS (SELECT user_id, item_id FROM engaged WHERE item_id IN (SELECT item_id FROM tracks)),
chosen AS (SELECT item_id, count(*) AS n FROM known GROUP BY ALL),
shared AS (SELECT a.item_id, b.item_id AS other_id, count(*) AS users FROM known a JOIN known b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
scored AS (SELECT s.*, round(users / sqrt(a.n * b.n), 6) AS score FROM shared s JOIN chosen a USING (item_id) JOIN chosen b ON b.item_id = s.other_id),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, other_id) AS rank FROM scored)
SELECT item_id, rank::INTEGER AS rank, other_id, users, score FROM r WHERE rank <= 10
"""

USER_HISTORY_RECOMMEND_SQL = f"""
WITH {INTAKE_CTE}, {VECTORS_CTE}, {_EV}, {_ENGAGED},
asked AS (SELECT v.query_id, v.user_id, v.ts, v.k, q.emb FROM valid v JOIN query_vec q USING (query_id)),
parts AS (
  SELECT a.query_id, p.i, avg(i.emb[p.i]) AS x, count(*) AS n
  FROM asked a JOIN engaged g ON g.user_id = a.user_id AND g.ts < a.ts JOIN item_vec i ON i.item_id = g.item_id, range(1, 33) p(i) GROUP BY ALL
),
taste AS (SELECT query_id, list(x ORDER BY i) AS taste, max(n) AS history FROM parts GROUP BY ALL),
s AS (
  SELECT a.query_id, a.k, i.item_id, coalesce(t.history, 0) AS history, {cosine_raw('a.emb', 'i.emb')} AS by_query, {cosine_raw('t.taste', 'i.emb')} AS by_taste
  FROM asked a LEFT JOIN taste t USING (query_id), item_vec i
),
m AS (SELECT *, round(CASE WHEN history > 0 THEN (by_query + by_taste) / 2 ELSE by_query END, 6) AS score FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, item_id) AS rank FROM m)
SELECT query_id, rank::INTEGER AS rank, item_id, score, history FROM r WHERE rank <= k
"""

STREAM_CARD_OUTCOMES_SQL = f"""
WITH {_EV},
v AS (SELECT DISTINCT ON (view_id) * FROM card_views WHERE item_id IS NOT NULL),
touch AS (SELECT event_id, query_id, item_id, act, ts FROM e WHERE act IN ('open_card', 'like', 'dismiss') AND item_id IS NOT NULL),
owned AS (
  SELECT t.event_id, t.act, t.ts, arg_max(v.view_id, (v.shown_at, v.view_id)) AS view_id
  FROM touch t JOIN v ON v.query_id = t.query_id AND v.item_id = t.item_id AND v.shown_at <= t.ts GROUP BY ALL
)
SELECT v.view_id, v.query_id, v.item_id, v.rank, v.shown_at, min(ts) FILTER (WHERE act = 'open_card') AS opened_at,
  min(ts) FILTER (WHERE act = 'like') AS liked_at, min(ts) FILTER (WHERE act = 'dismiss') AS dismissed_at
FROM v LEFT JOIN owned USING (view_id) GROUP BY ALL
"""

CHAT_LOG_RECONCILE_SQL = f"""
WITH {INTAKE_CTE},
m AS (SELECT DISTINCT ON (conv_id, seq) * FROM messages),
n AS (SELECT *, lead(type) OVER (PARTITION BY conv_id ORDER BY seq) AS next_type FROM m),
q AS (SELECT conv_id, seq, next_type, regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g') AS text FROM n WHERE type = 'user'),
r AS (SELECT conv_id, query_id, ts, regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g') AS text FROM intake_checked),
qn AS (SELECT *, row_number() OVER (PARTITION BY conv_id, text ORDER BY seq) AS nth FROM q),
rn AS (SELECT *, row_number() OVER (PARTITION BY conv_id, text ORDER BY ts, query_id) AS nth FROM r)
SELECT coalesce(q.conv_id, r.conv_id) AS conv_id, q.seq, r.query_id,
  CASE WHEN r.query_id IS NULL THEN 'not_received' WHEN q.seq IS NULL AND r.text IS NULL THEN 'unreadable' WHEN q.seq IS NULL THEN 'not_logged'
       WHEN q.next_type = 'ai' THEN 'answered' ELSE 'unanswered' END AS outcome
FROM qn q FULL OUTER JOIN rn r ON q.conv_id = r.conv_id AND q.text = r.text AND q.nth = r.nth
"""
