"""Brute-force DuckDB reference implementations of selected corpus queries, for testing on small tables."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PHRASE_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAREST_VECTORS = """
    WITH terms AS (
        SELECT vec_id, generate_subscripts(embedding, 1) AS term, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
        FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scores AS (
        SELECT q.vec_id AS query_id, d.vec_id, sum(q.x * d.x)::BIGINT AS score
        FROM terms q JOIN terms d ON q.term = d.term AND q.vec_id <> d.vec_id
        WHERE q.vec_id % 50 = 0 GROUP BY ALL
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5
"""

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ), placed AS (
        SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
    ), shingles AS (
        SELECT DISTINCT doc_id,
            string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
                AS shingle
        FROM placed QUALIFY place <= greatest(n_words - 4, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL
    ), pairs AS (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT src, dst FROM pairs JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
        WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
    ), reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, dst FROM reach JOIN links ON src = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (
        SELECT doc_id, {_PHRASE_WORDS} AS words FROM documents
    ), items AS (
        SELECT item_id, {_PHRASE_WORDS} AS words, least(len(words), 13) AS width FROM benchmark
    ), windows AS (
        SELECT item_id, width, array_to_string(words[place : place + width - 1], ' ') AS phrase
        FROM items, unnest(range(1, len(words) - width + 2)) AS starts(place) WHERE width > 0
    ), placed AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
    ), phrases AS (
        SELECT doc_id, place, width, string_agg(word, ' ') OVER (
            PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN 0 PRECEDING AND width - 1 FOLLOWING
        ) AS phrase
        FROM placed, (SELECT DISTINCT width FROM windows)
    ), hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
        FROM phrases JOIN windows USING (width, phrase)
    )
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
