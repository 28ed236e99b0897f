"""DuckDB reference queries for the corpus operations expressible in SQL, independent of the library's constants."""

QUALITY_RULE_VERDICTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS entry, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT entry, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT entry, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM placed WINDOW along AS (PARTITION BY entry ORDER BY place)
), twice AS (
    SELECT entry, place FROM windows WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY entry, triple) > 1
), covered AS (
    SELECT entry, count(DISTINCT place) AS repeats
    FROM (SELECT entry, unnest([place, place + 1, place + 2]) AS place FROM twice) GROUP BY entry
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           coalesce(length(array_to_string(lines, '')) - length(array_to_string(list_distinct(lines), '')), 0)
               AS dup_line_chars,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(list_filter(words, lambda word: NOT regexp_matches(word, '\p{L}'))) AS n_letterless_words
    FROM split LEFT JOIN covered USING (entry)
), judged AS (
    SELECT *, (n_words < 50)::BIGINT
              + 2 * (2 * n_repeat_words > n_words)::BIGINT
              + 4 * (10 * n_dup_lines > 3 * n_lines AND 5 * dup_line_chars > word_chars)::BIGINT
              + 8 * (10 * n_symbols > n_words)::BIGINT
              + 16 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::BIGINT
              + 32 * (5 * n_capitals > 2 * word_chars)::BIGINT
              + 64 * (5 * n_letterless_words > n_words)::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures % 4 > 0 AS base_failed, failures = 0 AS kept, failures, 'v2' AS policy
FROM judged
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS shingle
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach GROUP BY doc_id
"""
