"""DuckDB reference SQL for the queries, covering the columns that can be expressed in SQL."""

_LOWER_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

LICENSE_PHRASE_MATCHES = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
phrases(label, phrase) AS (VALUES
    ('mit', ['under', 'the', 'mit', 'license']),
    ('apache-2', ['apache', 'license', 'version', '2']),
    ('cc-by-nc', ['cc', 'by', 'nc'])),
places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM split JOIN phrases ON list_has_all(words, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_WINDOW_HITS = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, least(10, len(words)) AS size,
        unnest([words[i + 1:i + 10] FOR i IN range(greatest(1, len(words) - 9))]) AS run
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest([words[i + 1:i + size] FOR i IN range(len(words))]) AS run
    FROM split JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)),
hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

URL_RULE_MATCHES = f"""
WITH split AS (
    SELECT page_id, {_LOWER_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
rules(domain, prefix) AS (VALUES
    ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM split LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
