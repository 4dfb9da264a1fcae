"""Brute-force DuckDB SQL reference implementations of the corpus queries, used by the tests."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
    FROM split
), windows AS (
    SELECT *, CASE WHEN place + 50 <= n THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )) END AS passage
    FROM words
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS copied
    FROM windows
), covered AS (
    SELECT *, bool_or(copied) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TOKENIZE_SQL = rf"""regexp_extract_all(
    {_LOWER_ASCII_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item, {_TOKENIZE_SQL} AS words, least(len(words), 10) AS size
    FROM benchmark
), patterns AS (
    SELECT DISTINCT item, size, array_to_string(words[place + 1:place + size], ' ') AS passage
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS place FROM items WHERE size > 0)
), docs AS (
    SELECT doc_id, {_TOKENIZE_SQL} AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM words
), windows AS (
    SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS passage
    FROM ahead, (SELECT DISTINCT size FROM patterns)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS hit
    FROM windows JOIN patterns USING (size, passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

# Covers only the rule-based part of the URL verdicts.
URL_VERDICTS = f"""
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), rests AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END
        AS rest, split_part(split_part(rest, '?', 1), '#', 1) AS located
    FROM pages
), parts AS (
    SELECT page_id, {_LOWER_ASCII_SQL.format("split_part(located, '/', 1)")} AS host,
           located[length(host) + 1:] AS path
    FROM rests
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Covers only the phrase-matching part of the license findings.
LICENSE_MENTIONS = f"""
WITH phrases (phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')
), docs AS (
    SELECT doc_id, {_TOKENIZE_SQL} AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS passage
    FROM words
), mentions AS (
    SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(passage, phrase || ' ')
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id
"""
