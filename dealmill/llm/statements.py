"""DuckDB SQL reference implementations of selected queries, used as readable specifications and cross-checks."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
), windows AS (
    SELECT place, start, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM words
    WINDOW text AS (PARTITION BY place ORDER BY start)
), repeated AS (
    FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1
), covered AS (
    SELECT place, count(DISTINCT start + step) AS covered FROM repeated, range(3) AS steps(step) GROUP BY place
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed
        AND 4 * n_symbols <= n_words
        AND 2 * len(regexp_extract_all(whole, '\p{Lu}\p{Lu}+')) <= n_words
        AND 2 * n_dup_lines <= len(lines)
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM texts LEFT JOIN covered USING (place)
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT row_number() OVER () AS place, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text, false FROM documents UNION ALL SELECT item_id, text, true FROM benchmark)
        AS both_tables(id, text, is_item)
), words AS (
    SELECT place, id, is_item, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM texts
), equal_words AS (
    SELECT doc.place, doc.position, item.place AS item, item.id AS item_id, item.size,
        doc.position - item.position AS shift,
        doc.position - row_number() OVER (PARTITION BY doc.place, item.place, shift ORDER BY doc.position) AS run
    FROM words AS doc JOIN words AS item ON doc.word = item.word AND item.is_item AND NOT doc.is_item
), hit_words AS (
    SELECT *, count(*) OVER (PARTITION BY place, item, shift, run) AS matched
    FROM equal_words
    QUALIFY matched >= least(size, 13)
), hits AS (
    SELECT place, count(DISTINCT position) AS hit, list(DISTINCT item_id::VARCHAR) AS ids, max(matched) AS longest
    FROM hit_words
    GROUP BY place
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hit, 0) AS n_hit,
    coalesce(list_count(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN hits USING (place)
WHERE NOT is_item
"""

HARD_NEGATIVES = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
        list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable AS anchor JOIN usable AS other ON anchor.vec_id % 100 = 0 AND anchor.vec_id <> other.vec_id
), positives AS (
    FROM scores WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT
    anchor_id,
    positive.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY negative.score DESC, negative.vec_id)::INT AS rank,
    negative.vec_id AS negative_id,
    positive.score AS positive_score,
    negative.score AS negative_score
FROM positives AS positive JOIN scores AS negative USING (anchor_id)
WHERE NOT negative.is_alike AND 100 * negative.score BETWEEN 30 * positive.score AND 90 * positive.score
QUALIFY rank <= 10
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS latest FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < latest AS is_revisit FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, latest, NULL) AS refers_to
FROM judged
"""
