"""Brute-force DuckDB SQL reference implementations used to test some of the corpus queries."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS following
          FROM split)
    WHERE following IS NOT NULL OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""
"""Requires a `folds` table with `doc_id` and `held_out` columns, because DuckDB has no CRC-32."""

RULE_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
    FROM (
        FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS a,
                  unnest(words[2:]) AS b, unnest(words[3:]) AS c FROM split)
        WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS covered FROM windows GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other_id FROM usable a JOIN usable b
    ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95
), reachable (vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reachable.vec_id, other_id FROM reachable JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable GROUP BY vec_id
"""
