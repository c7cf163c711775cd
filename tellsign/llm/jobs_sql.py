"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH hashed AS (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""

_TERMS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_MATCHES = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL
),
lengths AS (
    SELECT doc_id, count(*) OVER () AS documents,
        75 + 25 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM postings GROUP BY doc_id
),
gains AS (
    SELECT doc_id, term,
        floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 12 * m)) AS gain
    FROM postings JOIN lengths USING (doc_id)
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY sum(gain) DESC, doc_id))::INTEGER AS rank,
    doc_id, sum(gain)::BIGINT AS score
FROM (SELECT item_id, {_TERMS} AS term FROM benchmark) JOIN gains USING (term)
GROUP BY item_id, doc_id HAVING sum(gain) > 0 QUALIFY rank <= 20
"""
