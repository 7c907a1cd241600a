"""Reference DuckDB queries that define the expected output of some reports, written for clarity rather than scale."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_sum([xy[1] * xy[2] FOR xy IN list_zip(q.vector, v.vector)]) AS total
        FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT
        query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY coalesce(total, 0) DESC, vec_id)::INTEGER AS rank,
        vec_id,
        coalesce(total, 0)::BIGINT AS score
    FROM scores
    QUALIFY rank <= 10
"""

BENCHMARK_OVERLAPS = f"""
    WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size, unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
        FROM items
        WHERE size > 0
    ),
    phrases AS (
        SELECT
            doc_id,
            unnest(range(len(words) - size + 1)) AS start,
            unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
        FROM texts, (SELECT DISTINCT size FROM windows)
    ),
    hits AS (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM phrases JOIN windows USING (phrase)
    ),
    runs AS (SELECT *, word - dense_rank() OVER (PARTITION BY doc_id ORDER BY word) AS run FROM hits),
    spans AS (SELECT doc_id, run, min(word) || ':' || (max(word) + 1) AS span FROM runs GROUP BY ALL)
    SELECT
        doc_id,
        any_value(len(words)) AS n_words,
        count(DISTINCT word) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
        n_hit > 0 AS contaminated,
        (SELECT coalesce(string_agg(span, ',' ORDER BY run), '') FROM spans WHERE doc_id = texts.doc_id) AS word_spans
    FROM texts LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id
"""

DEDUPLICATED_LINES = rf"""
    WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS (SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS line_no FROM texts),
    keyed AS (
        SELECT *, regexp_replace({_LOWER_CASED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
    ),
    boilerplate AS (
        SELECT key, max(doc_id) AS keeper
        FROM keyed
        WHERE length(key) >= 20
        GROUP BY key
        HAVING count(DISTINCT doc_id) >= 3
    )
    SELECT
        doc_id,
        count(*) AS n_lines,
        count(*) FILTER (doc_id <> keeper) AS n_dropped,
        sha256(coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (coalesce(keeper, doc_id) = doc_id), ''))
            AS kept_sha256
    FROM keyed LEFT JOIN boilerplate USING (key)
    GROUP BY doc_id
"""
