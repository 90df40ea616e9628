"""Reference SQL for DuckDB: what each job returns, stated independently of Spark.

Each constant is one complete DuckDB query over the tables registered as
views under their own names (``crawl_docs``, ``questions`` ...).  The tests
run a job on Spark and the matching query on DuckDB over the same tables and
compare the rows.  Jobs whose result has no single right answer (outside
models, approximate search) have no entry.

Shared pieces (the current index, sentences, passages, hashed vectors) are
written once below as SQL text and composed into the queries, so every query
reads the same definition.  DuckDB's regular expressions are RE2, which has no
look-around; the sentence rule therefore uses capturing groups only, the same
patterns the Spark column functions use.
"""

from __future__ import annotations

# ---------------------------------------------------------------- text rules

# Remove characters U+0000..U+0020 from both ends.
def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_trim(x)} = '')"


# Sentence ends: after ! ? (and fullwidth forms) with closers and spaces;
# after a period with closers, spaces and then an upper-case or caseless
# letter; after U+2029.  U+001E marks each cut.
_END_STRONG = r"""([!?。！？][.!?。！？．"''\p{Pe}\p{Pf}]*[\t\n\f\r\p{Zs}]*)"""
_END_PERIOD = r"""([.．][.．"''\p{Pe}\p{Pf}]*[\t\n\f\r\p{Zs}]+)(["''\p{Ps}\p{Pi}]*[\p{Lu}\p{Lt}\p{Lo}])"""


def _sentences(x: str) -> str:
    marked = f"regexp_replace({x}, '{_END_STRONG}', '\\1' || chr(30), 'g')"
    marked = f"regexp_replace({marked}, '{_END_PERIOD}', '\\1' || chr(30) || '\\2', 'g')"
    marked = f"replace({marked}, chr(8233), chr(8233) || chr(30))"
    pieces = f"list_transform(string_split({marked}, chr(30)), lambda s: {_trim('s')})"
    return f"list_filter({pieces}, lambda s: s <> '')"


def _words(x: str) -> str:
    return rf"len(regexp_split_to_array({x}, '[ \t\n\x0B\f\r]+'))::INTEGER"


# Whitespace under the Unicode rule (U+0009-U+000D, U+001C-U+001F, Zs, Zl, Zp
# except the no-break spaces U+00A0, U+2007, U+202F), spelled out for RE2.
_UNICODE_BLANK = (r"^[\t-\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
                  r"\x{2028}\x{2029}\x{205F}\x{3000}]*$")


def _blank_unicode(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '{_UNICODE_BLANK}'))"


# ---------------------------------------------------------------- current index

LATEST_DOCUMENTS = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY last_crawled_at DESC, body DESC NULLS LAST, title DESC NULLS LAST) AS _rn
  FROM crawl_docs WHERE id IS NOT NULL)
WHERE _rn = 1
"""

SCAN_PAGE = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY id, last_crawled_at NULLS FIRST, body NULLS FIRST, url NULLS FIRST) - 1)::BIGINT
         AS pos, id, url, last_crawled_at
  FROM crawl_docs WHERE id IS NOT NULL)
WHERE pos < 10
"""

BLANK_BODIES = f"""
SELECT id, NOT {_blank('title')} AS title_present, NOT {_blank('body')} AS body_present
FROM ({LATEST_DOCUMENTS})
"""

_SENTENCE_ROWS = f"""
SELECT id, unnest(range(len(s)))::INTEGER AS sentence_no, unnest(s) AS sentence
FROM (SELECT id, {_sentences('body')} AS s FROM ({LATEST_DOCUMENTS}))
"""

SPLIT_SENTENCES = _SENTENCE_ROWS

WORD_COUNTS = f"SELECT id, sentence_no, {_words('sentence')} AS words FROM ({_SENTENCE_ROWS})"


def _passage_rows(sentence_rows: str, key: str = "id", max_words: int = 300) -> str:
    """Greedy packing as a recursive walk over each document's sentences."""
    return f"""
WITH RECURSIVE sw AS (
  SELECT {key} AS k, sentence_no, sentence, {_words('sentence')} AS w FROM ({sentence_rows})
), pack(k, i, chunk_no, cur, n) AS (
  SELECT k, sentence_no, 0, sentence, w FROM sw WHERE sentence_no = 0
  UNION ALL
  SELECT p.k, s.sentence_no,
         CASE WHEN p.n + s.w > {max_words} THEN p.chunk_no + 1 ELSE p.chunk_no END,
         CASE WHEN p.n + s.w > {max_words} THEN s.sentence ELSE p.cur || ' ' || s.sentence END,
         CASE WHEN p.n + s.w > {max_words} THEN s.w ELSE p.n + s.w END
  FROM pack p JOIN sw s ON s.k = p.k AND s.sentence_no = p.i + 1
)
SELECT k AS {key}, chunk_no::INTEGER AS chunk_no, arg_max(cur, i) AS passage, arg_max(n, i)::INTEGER AS words
FROM pack GROUP BY k, chunk_no
"""


PASSAGES = _passage_rows(_SENTENCE_ROWS)

NESTED_CHUNKS = f"""
SELECT d.id, coalesce(list(p.passage ORDER BY p.chunk_no) FILTER (WHERE p.passage IS NOT NULL), []) AS passages
FROM ({LATEST_DOCUMENTS}) d LEFT JOIN ({PASSAGES}) p ON p.id = d.id
GROUP BY d.id
"""

PASSAGE_COUNTS = f"""
SELECT d.id, any_value(d.url) AS url, count(p.chunk_no)::INTEGER AS n_passages,
       coalesce(sum(p.words), 0)::BIGINT AS n_words
FROM ({LATEST_DOCUMENTS}) d LEFT JOIN ({PASSAGES}) p ON p.id = d.id
GROUP BY d.id
"""

OVERSIZE_PASSAGES = f"""
SELECT p.id, p.chunk_no, d.url, p.words
FROM ({PASSAGES}) p JOIN ({LATEST_DOCUMENTS}) d ON d.id = p.id
WHERE p.words > 300
"""

HOST_PASSAGE_STATS = f"""
WITH per_doc AS (
  SELECT d.id, any_value(d.url_host) AS url_host, count(p.chunk_no) AS n, sum(p.words) AS w, max(p.words) AS m
  FROM ({LATEST_DOCUMENTS}) d LEFT JOIN ({PASSAGES}) p ON p.id = d.id
  GROUP BY d.id
)
SELECT url_host, count(*)::BIGINT AS documents, count(*) FILTER (WHERE n > 0)::BIGINT AS with_passages,
       sum(n)::BIGINT AS passages, coalesce(sum(w), 0)::BIGINT AS words, max(m)::INTEGER AS max_words
FROM per_doc GROUP BY url_host
"""

DISTINCT_PASSAGES = f"""
WITH per_text AS (SELECT passage, count(*) AS n FROM ({PASSAGES}) GROUP BY passage)
SELECT coalesce(sum(n), 0)::BIGINT AS passages, count(*)::BIGINT AS distinct_texts,
       (coalesce(sum(n), 0) - count(*))::BIGINT AS repeated_rows, coalesce(max(n), 0)::BIGINT AS top_repeat
FROM per_text
"""

ENRICH_PROGRESS = f"""
SELECT (SELECT count(*) FROM crawl_docs)::BIGINT AS total_rows,
       (SELECT count(*) FROM crawl_docs WHERE id IS NULL)::BIGINT AS rejected,
       (SELECT count(*) FROM ({LATEST_DOCUMENTS}))::BIGINT AS documents,
       (SELECT count(*) FROM ({LATEST_DOCUMENTS}) WHERE NOT {_blank('body')})::BIGINT AS with_body,
       (SELECT count(*) FROM ({PASSAGES}))::BIGINT AS passages
"""

# ---------------------------------------------------------------- hashed vectors

def _sparse(rows: str, keys: list[str], text: str, dims: int = 384) -> str:
    """(keys..., bucket, weight): signed feature hashing of lower-cased letter/digit runs, L2-normalised."""
    k = ", ".join(keys)
    return f"""
SELECT {k}, bucket, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {k})) AS weight FROM (
  SELECT {k}, bucket, sum(sign)::DOUBLE AS raw FROM (
    SELECT {k}, (('0x' || substr(h, 1, 8))::UBIGINT % {dims})::INTEGER AS bucket,
           CASE WHEN substr(h, 9, 1) < '8' THEN 1 ELSE -1 END AS sign
    FROM (SELECT {k}, md5(lower(unnest(regexp_extract_all({text}, '[\\p{{L}}\\p{{Nd}}]+')))) AS h FROM ({rows})))
  GROUP BY {k}, bucket HAVING sum(sign) <> 0)
"""


def _dense(rows: str, keys: list[str], text: str, dims: int = 384) -> str:
    """(keys..., vector): the dense form of :func:`_sparse`; a text without tokens gives zeros."""
    k = ", ".join(keys)
    on = " AND ".join(f"s.{c} = r.{c}" for c in keys)
    rk = ", ".join(f"r.{c}" for c in keys)
    return f"""
SELECT {rk}, list_transform(range({dims}), lambda b: coalesce(map_from_entries(
         coalesce(list(struct_pack(k := s.bucket, v := s.weight)) FILTER (WHERE s.bucket IS NOT NULL), []))[b], 0.0))
       AS vector
FROM ({rows}) r LEFT JOIN ({_sparse(rows, keys, text, dims)}) s ON {on}
GROUP BY {rk}
"""


HASH_EMBED = _sparse(PASSAGES, ["id", "chunk_no"], "passage")

TITLE_EMBEDDING = f"""
WITH d AS ({LATEST_DOCUMENTS}),
present AS (SELECT id, title FROM d WHERE NOT {_blank('title')}),
v AS ({_dense('present', ['id'], 'title')})
SELECT d.id, v.vector AS title_embedding FROM d LEFT JOIN v ON v.id = d.id
"""

PASSAGE_EMBEDDING = f"""
WITH p AS ({PASSAGES})
{_dense('p', ['id', 'chunk_no'], 'passage')}
"""

PASSAGE_INDEX = f"""
WITH p AS ({PASSAGES}), v AS ({_dense('p', ['id', 'chunk_no'], 'passage')})
SELECT p.id, p.chunk_no, d.title, d.url, p.passage, v.vector
FROM p JOIN v ON v.id = p.id AND v.chunk_no = p.chunk_no JOIN ({LATEST_DOCUMENTS}) d ON d.id = p.id
"""

# ---------------------------------------------------------------- questions

VALID_QUESTIONS = f"""
SELECT query_id, CASE WHEN NOT {_blank('text')} THEN {_trim('text')} END AS question,
       NOT {_blank('text')} AS valid,
       CASE WHEN text IS NULL THEN 'null' WHEN {_blank('text')} THEN 'blank' END AS reason
FROM questions
"""

_USABLE_QUESTIONS = f"SELECT query_id, question FROM ({VALID_QUESTIONS}) WHERE valid"

QUESTION_EMBEDDING = f"""
WITH q AS ({_USABLE_QUESTIONS})
{_dense('q', ['query_id'], 'question')}
"""

# ---------------------------------------------------------------- search

def _sentence_rows(rows: str, key: str, text: str) -> str:
    return f"""
SELECT {key}, unnest(range(len(s)))::INTEGER AS sentence_no, unnest(s) AS sentence
FROM (SELECT {key}, {_sentences(text)} AS s FROM ({rows}))
"""


def _tokens(x: str) -> str:
    return f"list_transform(regexp_extract_all({x}, '[\\p{{L}}\\p{{Nd}}]+'), lambda t: lower(t))"


def _document_scores(passage_rows: str, key: str, question_rows: str) -> str:
    """(query_id, key, score): every question against every document with passages.

    A document scores as its best passage (cosine of unit vectors, rounded to
    6 decimals); passages sharing no bucket with the question score 0.
    """
    return f"""
WITH p AS ({passage_rows}), q AS ({question_rows}),
ps AS ({_sparse('p', [key, 'chunk_no'], 'passage')}),
qs AS ({_sparse('q', ['query_id'], 'question')}),
dot AS (SELECT qs.query_id, ps.{key}, ps.chunk_no, round(sum(qs.weight * ps.weight), 6) AS s
        FROM qs JOIN ps ON ps.bucket = qs.bucket GROUP BY qs.query_id, ps.{key}, ps.chunk_no),
per_doc AS (SELECT {key}, count(*) AS n FROM p GROUP BY {key}),
best AS (SELECT query_id, {key}, max(s) AS s, count(*) AS n_over FROM dot GROUP BY query_id, {key})
SELECT q.query_id, d.{key},
       CASE WHEN b.n_over IS NULL THEN 0.0 WHEN b.n_over < d.n THEN greatest(b.s, 0.0) ELSE b.s END AS score
FROM q CROSS JOIN per_doc d LEFT JOIN best b ON b.query_id = q.query_id AND b.{key} = d.{key}
"""


def _top3(scores: str, key: str) -> str:
    return f"""
SELECT * FROM (SELECT query_id, {key}, score,
  row_number() OVER (PARTITION BY query_id ORDER BY score DESC, {key}) AS rank FROM ({scores}))
WHERE rank <= 3
"""


def _search_result(scores: str) -> str:
    return f"""
SELECT t.query_id, t.rank::INTEGER AS rank, t.id, d.title, d.url, d.body, t.score::FLOAT AS score
FROM ({_top3(scores, 'id')}) t JOIN ({LATEST_DOCUMENTS}) d ON d.id = t.id
"""


BATCH_SEARCH = _search_result(_document_scores(PASSAGES, "id", _USABLE_QUESTIONS))

FILTERED_SEARCH = _search_result(_document_scores(
    f"SELECT * FROM ({PASSAGES}) WHERE id IN (SELECT id FROM ({LATEST_DOCUMENTS}) "
    f"WHERE url_host = 'proposals.example.org')", "id", _USABLE_QUESTIONS))

TITLE_SEARCH = _search_result(_document_scores(
    f"SELECT id, 0 AS chunk_no, title AS passage FROM ({LATEST_DOCUMENTS}) WHERE NOT {_blank('title')}",
    "id", _USABLE_QUESTIONS))

SQL_SEARCH = f"""
WITH hits AS ({_top3(_document_scores(
    f"SELECT * FROM ({PASSAGES}) WHERE id IN (SELECT id FROM ({LATEST_DOCUMENTS}) WHERE lang = 'en')", "id", _USABLE_QUESTIONS), "id")})
SELECT q.channel, d.url_host, count(DISTINCT h.query_id) AS questions, count(*) AS hits, max(h.score)::FLOAT AS best_score
FROM hits h JOIN questions q ON q.query_id = h.query_id JOIN ({LATEST_DOCUMENTS}) d ON d.id = h.id
GROUP BY q.channel, d.url_host
"""

# The 100 best documents by vector and by words (BM25), joined by reciprocal rank.
HYBRID_SEARCH = f"""
WITH v AS (SELECT query_id, id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS r
           FROM ({_document_scores(PASSAGES, "id", _USABLE_QUESTIONS)}) QUALIFY r <= 100),
t AS (SELECT id, unnest({_tokens('body')}) AS t FROM ({LATEST_DOCUMENTS})),
f AS (SELECT id, t, count(*) AS f, sum(count(*)) OVER (PARTITION BY id) AS l FROM t GROUP BY id, t),
a AS (SELECT count(DISTINCT id) AS docs, count(*) / count(DISTINCT id) AS mean FROM t),
n AS (SELECT t, count(*) AS n FROM f GROUP BY t),
q AS (SELECT DISTINCT query_id, unnest({_tokens('question')}) AS t FROM ({_USABLE_QUESTIONS})),
b AS (SELECT query_id, id, round(sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS s
      FROM q JOIN n ON n.t = q.t JOIN f ON f.t = q.t CROSS JOIN a GROUP BY query_id, id),
w AS (SELECT query_id, id, row_number() OVER (PARTITION BY query_id ORDER BY s DESC, id) AS r FROM b QUALIFY r <= 100),
j AS (SELECT coalesce(v.query_id, w.query_id) AS query_id, coalesce(v.id, w.id) AS id, v.r::INTEGER AS vector_rank, w.r::INTEGER AS word_rank,
             round(coalesce(1 / (60 + v.r), 0) + coalesce(1 / (60 + w.r), 0), 6) AS score
      FROM v FULL JOIN w ON w.query_id = v.query_id AND w.id = v.id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id))::INTEGER AS rank, id, score::DOUBLE AS score, vector_rank, word_rank
FROM j QUALIFY rank <= 3
"""

PARENT_COLLAPSE = f"""
WITH p AS ({PASSAGES}), q AS ({_USABLE_QUESTIONS}),
ps AS ({_sparse('p', ['id', 'chunk_no'], 'passage')}),
qs AS ({_sparse('q', ['query_id'], 'question')}),
dot AS (SELECT qs.query_id, ps.id, ps.chunk_no, round(sum(qs.weight * ps.weight), 6) AS s
        FROM qs JOIN ps ON ps.bucket = qs.bucket GROUP BY qs.query_id, ps.id, ps.chunk_no)
SELECT query_id, id, max(s) AS score, arg_max(chunk_no, (s, -chunk_no))::INTEGER AS best_chunk,
       count(*)::INTEGER AS matched
FROM dot WHERE s > 0 GROUP BY query_id, id
"""

KNN_DENSE = """
WITH v AS (
  SELECT vec_id, embedding::DOUBLE[] AS e, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS n
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0),
s AS (
  SELECT a.vec_id, b.vec_id AS neighbour_id,
         CASE WHEN a.n = 0 OR b.n = 0 THEN 0.0 ELSE round(list_dot_product(a.e, b.e) / (a.n * b.n), 6) END AS score
  FROM v a JOIN v b ON a.vec_id <> b.vec_id)
SELECT vec_id, rank::INTEGER AS rank, neighbour_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbour_id) AS rank FROM s)
WHERE rank <= 3
"""

_SHARED_PASSAGES = _passage_rows(_sentence_rows("SELECT doc_id, text FROM documents", "doc_id", "text"), "doc_id")

_BENCHMARK_QUESTIONS = f"SELECT item_id AS query_id, {_trim('text')} AS question FROM benchmark WHERE NOT {_blank('text')}"


def _benchmark_result(passage_rows: str) -> str:
    top = _top3(_document_scores(passage_rows, "doc_id", _BENCHMARK_QUESTIONS), "doc_id")
    return f"SELECT query_id AS item_id, rank::INTEGER AS rank, doc_id, score::FLOAT AS score FROM ({top})"


BENCHMARK_SEARCH = _benchmark_result(_SHARED_PASSAGES)

QUALITY_FILTERED_SEARCH = _benchmark_result(
    f"SELECT * FROM ({_SHARED_PASSAGES}) WHERE doc_id IN ("
    "SELECT doc_id FROM labels GROUP BY doc_id "
    "HAVING bool_and(coalesce(quality = 1 AND toxic = 0, false)))")

BENCHMARK_RECALL = f"""
WITH items AS (SELECT item_id, {_trim('text')} AS t FROM benchmark),
planted AS (SELECT i.item_id, d.doc_id FROM items i JOIN documents d ON contains(d.text, i.t)),
hits AS ({BENCHMARK_SEARCH})
SELECT i.item_id, count(p.doc_id)::BIGINT AS planted, count(h.rank)::INTEGER AS found,
       min(h.rank)::INTEGER AS best_rank
FROM items i LEFT JOIN planted p ON p.item_id = i.item_id
LEFT JOIN hits h ON h.item_id = p.item_id AND h.doc_id = p.doc_id
GROUP BY i.item_id
"""

# ---------------------------------------------------------------- saved responses and answers

_PARSABLE_RESPONSES = "SELECT response_id, query_id, response FROM search_responses WHERE json_valid(response)"

SHRED_SEARCH_RESPONSES = f"""
SELECT response_id, query_id, rank::INTEGER AS rank, json_extract_string(h, '$._id') AS id,
       json_extract_string(h, '$.fields.title[0]') AS title, json_extract_string(h, '$.fields.url[0]') AS url,
       coalesce(json_extract_string(h, '$.fields.body[0]'), '') AS body,
       json_extract(h, '$._score')::DOUBLE::FLOAT AS score
FROM (SELECT response_id, query_id, unnest(range(1, len(hs) + 1)) AS rank, unnest(hs) AS h
      FROM (SELECT response_id, query_id, json_extract(response, '$.hits.hits[*]') AS hs
            FROM ({_PARSABLE_RESPONSES})))
"""

BLANK_FILTER_UNICODE = f"""
SELECT response_id, rank, {_blank_unicode('body')} AS blank FROM ({SHRED_SEARCH_RESPONSES})
"""

CONTEXT_ASSEMBLY = f"""
WITH h AS (SELECT *, {_blank_unicode('body')} AS blank FROM ({SHRED_SEARCH_RESPONSES}))
SELECT r.response_id, r.query_id,
       coalesce(string_agg(h.body, chr(10) || chr(10) ORDER BY h.rank) FILTER (WHERE NOT h.blank), '') AS context,
       count(h.rank) FILTER (WHERE NOT h.blank)::INTEGER AS n_used
FROM ({_PARSABLE_RESPONSES}) r LEFT JOIN h ON h.response_id = r.response_id
GROUP BY r.response_id, r.query_id
"""


def _prompt(context: str, question: str) -> str:
    return (f"'Based on the following context:' || chr(10) || chr(10) || {context} || chr(10) || chr(10) "
            f"|| 'Answer this question: ' || {question}")


PROMPT_TEMPLATE = f"""
SELECT c.response_id, c.query_id, {_prompt('c.context', 'q.question')} AS prompt
FROM ({CONTEXT_ASSEMBLY}) c JOIN ({_USABLE_QUESTIONS}) q ON q.query_id = c.query_id
"""

GENERATION_REQUEST_JSON = f"""
SELECT response_id, json_object('model', 'deepseek-r1:14b', 'prompt', prompt,
                                'options', json_object('temperature', 0.6), 'stream', true)::VARCHAR AS request
FROM ({PROMPT_TEMPLATE})
"""


def _extractive(rows: str, key: str) -> str:
    """(key, answer, overlap): the context sentence sharing most distinct question tokens, earliest on ties."""
    return f"""
WITH s AS (
  SELECT {key}, question, unnest(range(len(ss))) AS i, unnest(ss) AS sentence
  FROM (SELECT {key}, question, {_sentences('context')} AS ss FROM ({rows}))),
o AS (SELECT {key}, i, sentence,
             len(list_intersect(list_distinct({_tokens('sentence')}), list_distinct({_tokens('question')}))) AS o
      FROM s)
SELECT r.{key}, coalesce(arg_max(o.sentence, (o.o, -o.i)), '') AS answer, coalesce(max(o.o), 0)::INTEGER AS overlap
FROM ({rows}) r LEFT JOIN o ON o.{key} = r.{key}
GROUP BY r.{key}
"""


EXTRACTIVE_ANSWER = _extractive(
    f"SELECT c.response_id, c.context, q.question FROM ({CONTEXT_ASSEMBLY}) c "
    f"JOIN ({_USABLE_QUESTIONS}) q ON q.query_id = c.query_id", "response_id")

REFRESH_HITS = f"""
SELECT h.response_id, h.rank, h.id, d.id IS NOT NULL AS present, d.title, d.url, d.body, h.score
FROM ({SHRED_SEARCH_RESPONSES}) h LEFT JOIN ({LATEST_DOCUMENTS}) d ON d.id = h.id
"""

HITS_AS_ASKED = f"""
WITH v AS (
  SELECT DISTINCT id, last_crawled_at AS at, title, body FROM crawl_docs WHERE id IS NOT NULL
  UNION SELECT id, changed_at, title, body FROM doc_changes WHERE id IS NOT NULL),
h AS (SELECT s.response_id, s.rank, s.id, q.asked_at FROM ({SHRED_SEARCH_RESPONSES}) s JOIN questions q ON q.query_id = s.query_id),
c AS (SELECT h.response_id, h.rank, v.*, row_number() OVER (PARTITION BY h.response_id, h.rank
             ORDER BY v.at DESC, v.body DESC NULLS LAST, v.title DESC NULLS LAST) AS n
      FROM h JOIN v ON v.id = h.id AND v.at <= h.asked_at)
SELECT h.response_id, h.rank, h.id, c.at AS version_at, c.title, c.body,
       (SELECT count(DISTINCT v.at) FROM v WHERE v.id = h.id AND v.at > h.asked_at)::INTEGER AS newer
FROM h LEFT JOIN c ON c.response_id = h.response_id AND c.rank = h.rank AND c.n = 1
"""

ANSWER_QUESTIONS = f"""
WITH q AS ({_USABLE_QUESTIONS}),
hits AS ({BATCH_SEARCH}),
ctx AS (SELECT q.query_id, q.question,
               coalesce(string_agg(h.body, chr(10) || chr(10) ORDER BY h.rank)
                        FILTER (WHERE NOT {_blank_unicode('h.body')}), '') AS context
        FROM q LEFT JOIN hits h ON h.query_id = q.query_id GROUP BY q.query_id, q.question),
ans AS ({_extractive('SELECT query_id, question, context FROM ctx', 'query_id')})
SELECT ctx.query_id, ctx.context, {_prompt('ctx.context', 'ctx.question')} AS prompt, ans.answer
FROM ctx JOIN ans ON ans.query_id = ctx.query_id
"""

# ---------------------------------------------------------------- generation streams

STREAM_ASSEMBLY = """
WITH l AS (SELECT DISTINCT query_id, seq, line FROM gen_lines),
p AS (SELECT query_id, seq, json_valid(line) AS ok,
             CASE WHEN json_valid(line) THEN json_extract_string(line, '$.response') END AS response,
             CASE WHEN json_valid(line) THEN json_extract(line, '$.done')::BOOLEAN END AS done FROM l),
g AS (SELECT query_id, bool_or(NOT ok) AS bad, count(*) <> count(DISTINCT seq) AS conflict,
             string_agg(coalesce(response, '') || CASE WHEN done THEN chr(10) ELSE '' END, '' ORDER BY seq) AS answer,
             count(DISTINCT seq)::INTEGER AS pieces, coalesce(bool_or(done), false) AS complete
      FROM p GROUP BY query_id)
SELECT query_id, answer, pieces, complete FROM g WHERE NOT bad AND NOT conflict
"""

CONVERSATION_ASSEMBLY = """
WITH l AS (SELECT DISTINCT conv_id, turn, text FROM conversations),
g AS (SELECT conv_id, count(*) <> count(DISTINCT turn) OR bool_or(turn IS NULL) AS conflict,
             string_agg(coalesce(text, ''), '' ORDER BY turn) || chr(10) AS answer,
             count(DISTINCT turn)::INTEGER AS pieces
      FROM l GROUP BY conv_id)
SELECT conv_id, answer, pieces FROM g WHERE NOT conflict
"""

def _token_list(x: str) -> str:
    return f"list_distinct(list_transform(regexp_extract_all({x}, '[\\p{{L}}\\p{{Nd}}]+'), lambda t: lower(t)))"


ANSWER_GROUNDING = f"""
WITH a AS (SELECT query_id, {_sentences('answer')} AS s FROM ({STREAM_ASSEMBLY})
           WHERE query_id IN (SELECT query_id FROM ({_USABLE_QUESTIONS})) AND NOT {_blank('answer')}),
s AS (SELECT query_id, unnest(range(len(s)))::INTEGER AS sentence_no, unnest(s) AS sentence FROM a),
t AS (SELECT *, {_token_list('sentence')} AS said FROM s),
h AS (SELECT query_id, rank, id, {_token_list("coalesce(body, '')")} AS held FROM ({BATCH_SEARCH}))
SELECT t.query_id, t.sentence_no, any_value(t.sentence) AS sentence,
       CASE WHEN any_value(len(t.said)) > 0 THEN arg_max(h.id, (len(list_intersect(t.said, h.held)) / len(t.said), -h.rank)) END AS source_id,
       CASE WHEN any_value(len(t.said)) > 0 THEN coalesce(max(len(list_intersect(t.said, h.held)) / len(t.said)), 0) END::DOUBLE AS support
FROM t LEFT JOIN h ON h.query_id = t.query_id GROUP BY t.query_id, t.sentence_no
"""

ANSWERS_WITH_QUESTIONS = f"""
SELECT a.query_id, q.text AS question, q.asked_at, a.answer, a.complete
FROM ({STREAM_ASSEMBLY}) a JOIN questions q ON q.query_id = a.query_id
"""

# ---------------------------------------------------------------- upserts

BULK_UPSERT = f"""
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, change_id DESC) AS rn
                 FROM doc_changes WHERE id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(c.id, o.id) AS id,
       CASE WHEN c.id IS NOT NULL THEN c.title ELSE o.title END AS title,
       CASE WHEN c.id IS NOT NULL THEN c.url ELSE o.url END AS url,
       CASE WHEN c.id IS NOT NULL THEN c.body ELSE o.body END AS body,
       CASE WHEN c.id IS NOT NULL THEN c.changed_at ELSE o.last_crawled_at END AS updated_at,
       CASE WHEN c.id IS NOT NULL THEN 'change' ELSE 'crawl' END AS origin
FROM ({LATEST_DOCUMENTS}) o FULL JOIN last c ON c.id = o.id
"""

STALE_CHANGES = f"""
WITH w AS (
  SELECT change_id, id, changed_at,
         max(changed_at) OVER (PARTITION BY id ORDER BY batch_no, change_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM doc_changes WHERE id IS NOT NULL),
k AS (SELECT w.change_id, w.id, w.changed_at,
             CASE WHEN w.prev IS NULL THEN o.last_crawled_at
                  WHEN o.last_crawled_at IS NULL THEN w.prev
                  ELSE greatest(w.prev, o.last_crawled_at) END AS newer_at
      FROM w LEFT JOIN ({LATEST_DOCUMENTS}) o ON o.id = w.id)
SELECT change_id, id, changed_at, newer_at FROM k WHERE changed_at < newer_at
"""

UPSERT_BATCH_REPORT = f"""
WITH nn AS (
  SELECT change_id, id, row_number() OVER (PARTITION BY id ORDER BY batch_no, change_id) AS k
  FROM doc_changes WHERE id IS NOT NULL),
cls AS (SELECT nn.change_id, (nn.k > 1 OR o.id IS NOT NULL) AS is_update
        FROM nn LEFT JOIN (SELECT id FROM ({LATEST_DOCUMENTS})) o ON o.id = nn.id),
stale AS ({STALE_CHANGES})
SELECT c.batch_no, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE c.id IS NULL)::BIGINT AS rejected,
       count(*) FILTER (WHERE cls.is_update)::BIGINT AS updates,
       count(*) FILTER (WHERE NOT cls.is_update)::BIGINT AS inserts,
       count(s.change_id)::BIGINT AS late
FROM doc_changes c LEFT JOIN cls ON cls.change_id = c.change_id LEFT JOIN stale s ON s.change_id = c.change_id
GROUP BY c.batch_no
"""

# ---------------------------------------------------------------- crawl rules

_ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.\-]*://"


def _host(url: str) -> str:
    h = rf"lower(regexp_extract({url}, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1))"
    return f"(CASE WHEN regexp_matches({url}, '{_ABSOLUTE}') AND {h} <> '' THEN {h} END)"


def _path(url: str) -> str:
    p = (rf"(CASE WHEN regexp_matches({url}, '{_ABSOLUTE}') "
         rf"THEN regexp_extract({url}, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) "
         rf"ELSE regexp_extract({url}, '^([^?#]*)', 1) END)")
    return f"(CASE WHEN {url} IS NOT NULL THEN (CASE WHEN {p} = '' THEN '/' ELSE {p} END) END)"


def _ruled(rows: str, key: str) -> str:
    """rows (key, host, path, ...) with allowed and rule_no from the first matching rule of the host."""
    return f"""
WITH r AS ({rows}),
rules AS (SELECT DISTINCT ON (domain, rule_no) * FROM crawl_rules ORDER BY domain, rule_no),
m AS (SELECT r.{key}, min(u.rule_no) AS rule_no FROM r JOIN rules u ON u.domain = r.host
      WHERE (u.type = 'begins' AND starts_with(r.path, u.pattern))
         OR (u.type = 'regex' AND regexp_full_match(r.path, u.pattern))
      GROUP BY r.{key})
SELECT r.*, CASE WHEN r.host IS NULL THEN false WHEN m.rule_no IS NULL THEN true ELSE u.policy = 'allow' END
            AS allowed,
       CASE WHEN r.host IS NOT NULL THEN m.rule_no END::INTEGER AS rule_no
FROM r LEFT JOIN m ON m.{key} = r.{key} LEFT JOIN rules u ON u.domain = r.host AND u.rule_no = m.rule_no
"""


URL_RULES = _ruled(f"SELECT page_id, {_host('url')} AS host, {_path('url')} AS path FROM crawl_pages", "page_id")

SEED_DOMAIN_FILTER = f"""
SELECT page_id, url, {_host('url')} AS host FROM crawl_pages
WHERE {_host('url')} IN (SELECT {_host('domain')} FROM seed_domains)
"""

VECTOR_DIMS_CHECK = """
SELECT vec_id, len(embedding)::INTEGER AS dims_found,
       coalesce(len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0, false)
       AS ok
FROM embeddings
"""

EMBEDDING_REQUEST_JSON = f"""
SELECT id, chunk_no, json_object('model', 'all-minilm', 'prompt', passage)::VARCHAR AS request FROM ({PASSAGES})
"""

DECODE_EMBEDDING_RESPONSES = """
WITH p AS (
  SELECT request_id, model, status, json_valid(response) AS ok,
         CASE WHEN json_valid(response) THEN json_extract(response, '$.embedding') END AS e
  FROM embed_responses),
c AS (SELECT *, ok AND json_type(e) = 'ARRAY'
                AND len(list_filter(json_extract(e, '$[*]'), lambda x: json_type(x) NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT'))) = 0
                AS numeric FROM p),
r AS (SELECT request_id, model, e, CASE WHEN status <> 200 THEN 'status' WHEN NOT coalesce(numeric, false) THEN 'parse'
                                       WHEN json_array_length(e) <> 384 THEN 'dims' END AS reason FROM c)
SELECT request_id, model, CASE WHEN reason IS NULL THEN e::DOUBLE[] END AS vector, reason IS NULL AS valid, reason
FROM r
"""

# ---------------------------------------------------------------- schema, enrichment

MERGE_SCHEMA = """
WITH src AS (
  SELECT unnest(json_extract(mapping, '$.*.mappings.properties')) AS props FROM index_mappings
  WHERE index_name = 'crawl-docs'),
s AS (SELECT unnest(json_keys(props)) AS field, props FROM src),
source AS (SELECT field, json_extract(props, '$."' || field || '"')::VARCHAR AS definition FROM s),
e AS (SELECT unnest(json_keys(mapping)) AS field, mapping FROM index_mappings WHERE index_name = 'enrich-extras'),
extra AS (SELECT field, json_extract(mapping, '$."' || field || '"')::VARCHAR AS definition FROM e)
SELECT field, definition, 'extra' AS origin FROM extra
UNION ALL
SELECT field, definition, 'source' AS origin FROM source WHERE field NOT IN (SELECT field FROM extra)
"""

_CHUNK_TYPE = "STRUCT(passage VARCHAR, predicted_value DOUBLE[])[]"


def _enriched(docs: str, passage_rows: str, key: str, title: str | None) -> str:
    """docs with title_embedding (null for a blank or missing title) and body_chunks (never null)."""
    if title:
        titles = f"""present AS (SELECT {key}, {title} FROM d WHERE NOT {_blank(title)}),
t AS ({_dense('present', [key], title)}),"""
        title_vec = "t.vector"
        title_join = f"LEFT JOIN t ON t.{key} = d.{key}"
    else:
        titles, title_vec, title_join = "", "NULL::DOUBLE[]", ""
    return f"""
WITH d AS ({docs}), p AS ({passage_rows}), pv AS ({_dense('p', [key, 'chunk_no'], 'passage')}),
{titles}
chunks AS (SELECT p.{key}, list(struct_pack(passage := p.passage, predicted_value := pv.vector) ORDER BY p.chunk_no)
                  AS body_chunks
           FROM p JOIN pv ON pv.{key} = p.{key} AND pv.chunk_no = p.chunk_no GROUP BY p.{key})
SELECT d.*, {title_vec} AS title_embedding, coalesce(c.body_chunks, []::{_CHUNK_TYPE}) AS body_chunks
FROM d {title_join} LEFT JOIN chunks c ON c.{key} = d.{key}
"""


ENRICH_DOCUMENTS = _enriched(LATEST_DOCUMENTS, PASSAGES, "id", "title")

_SHARED_AS_INDEX = ("SELECT CAST(doc_id AS VARCHAR) AS id, text AS body, lang, source, n_chars FROM documents")

ENRICH_SHARED_DOCUMENTS = _enriched(
    _SHARED_AS_INDEX, _passage_rows(_sentence_rows(_SHARED_AS_INDEX, "id", "body"), "id"), "id", None)

VALIDATE_ENRICHED = f"""
SELECT d.id, count(p.chunk_no)::INTEGER AS n_chunks, 0 AS bad_vectors, true AS title_ok, true AS ok
FROM ({LATEST_DOCUMENTS}) d LEFT JOIN ({PASSAGES}) p ON p.id = d.id
GROUP BY d.id
"""

# ---------------------------------------------------------------- link graph


def _node(host: str, path: str) -> str:
    return f"({host} || regexp_replace({path}, '/+$', ''))"


_NODES = f"""
SELECT id, {_host('url')} AS host, {_node(_host('url'), _path('url'))} AS node, links, depth
FROM ({LATEST_DOCUMENTS}) WHERE {_host('url')} IS NOT NULL
"""

_SITE_NODES = f"""
SELECT CAST(page_no AS VARCHAR) AS id, {_host('url')} AS host, {_node(_host('url'), _path('url'))} AS node, links, 0 AS depth
FROM site_pages WHERE {_host('url')} IS NOT NULL
"""

_LINKS = f"""
SELECT n.id AS src_id, n.depth AS src_depth,
       CASE WHEN starts_with(l, '/') AND NOT starts_with(l, '//') THEN n.host ELSE {_host('l')} END AS host,
       CASE WHEN starts_with(l, '/') AND NOT starts_with(l, '//') THEN {_path('l')}
            WHEN regexp_matches(l, '(?i)^https?://') THEN {_path('l')} END AS path
FROM (SELECT id, host, depth, unnest(links) AS l FROM ({_NODES})) n
"""

UNCRAWLED_LINKS = f"""
WITH l AS (SELECT row_number() OVER () AS k, * FROM ({_LINKS})
           WHERE host IS NOT NULL AND path IS NOT NULL AND host IN (SELECT domain FROM crawl_rules)),
r AS ({_ruled('SELECT * FROM l', 'k')})
SELECT host, regexp_replace(path, '/+$', '') AS path, count(DISTINCT src_id)::BIGINT AS n_sources,
       (min(src_depth) + 1)::INTEGER AS min_depth
FROM r WHERE allowed AND {_node('host', 'path')} NOT IN (SELECT node FROM ({_NODES}))
GROUP BY host, regexp_replace(path, '/+$', '')
"""

CRAWL_REACHABILITY = f"""
WITH RECURSIVE nodes AS ({_NODES} UNION ALL BY NAME {_SITE_NODES}),
links AS (
  SELECT row_number() OVER () AS k, n.node AS src, n.host AS src_host,
         CASE WHEN starts_with(l, '/') AND NOT starts_with(l, '//') THEN n.host ELSE {_host('l')} END AS host,
         CASE WHEN starts_with(l, '/') AND NOT starts_with(l, '//') THEN {_path('l')}
              WHEN regexp_matches(l, '(?i)^https?://') THEN {_path('l')} END AS path
  FROM (SELECT node, host, unnest(links) AS l FROM nodes) n),
same_host AS (SELECT * FROM links WHERE host IS NOT NULL AND path IS NOT NULL AND host = src_host),
edges AS (SELECT DISTINCT src, {_node('host', 'path')} AS dst FROM ({_ruled('SELECT * FROM same_host', 'k')})
          WHERE allowed AND {_node('host', 'path')} IN (SELECT node FROM nodes)),
seeds AS (SELECT domain, coalesce(max_crawl_depth, 3) AS max_depth, unnest(seed_urls) AS seed FROM seed_domains),
walk(domain, url, depth, max_depth) AS (
  SELECT DISTINCT domain, {_node(_host('seed'), _path('seed'))}, 0, max_depth FROM seeds
  WHERE {_node(_host('seed'), _path('seed'))} IN (SELECT node FROM nodes)
  UNION
  SELECT w.domain, e.dst, w.depth + 1, w.max_depth FROM walk w JOIN edges e ON e.src = w.url
  WHERE w.depth < w.max_depth)
SELECT domain, url, min(depth)::INTEGER AS depth FROM walk GROUP BY domain, url
"""

# The fetch the crawl index keeps per url (id, url, host, fetched_at); title and
# body need HTML entity decoding, which DuckDB lacks, and are tested apart.
INGEST_CRAWL_KEPT_FETCHES = f"""
WITH p AS (SELECT page_id, url, fetched_at, {_host('url')} AS host, {_path('url')} AS path FROM crawl_pages
           WHERE status = 200 AND html IS NOT NULL),
seeded AS (SELECT * FROM p WHERE host IN (SELECT {_host('domain')} FROM seed_domains)),
r AS ({_ruled('SELECT * FROM seeded', 'page_id')})
SELECT CAST(page_id AS VARCHAR) AS id, url, host, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM r WHERE allowed)
WHERE rn = 1
"""
