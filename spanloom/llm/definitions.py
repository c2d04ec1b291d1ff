"""Reference implementations of selected reports in DuckDB SQL, used by the tests."""

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 1) + 1),
        lambda i: array_to_string(words[i:i + 2], ' '))) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
words AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM words GROUP BY lang),
occurrences AS (
    SELECT lang, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS phrase
    FROM words, range(1, 5) widths(width)
),
counts AS MATERIALIZED (
    SELECT lang, width, phrase, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
),
cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(string_split(phrase, ' ')[:k], ' ') AS head,
           array_to_string(string_split(phrase, ' ')[k + 1:], ' ') AS tail
    FROM counts JOIN range(1, 4) places(k) ON k < width
),
scored AS (
    SELECT cuts.lang, cuts.phrase, a, x.f AS l, y.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts x ON x.lang = cuts.lang AND x.phrase = head
    JOIN counts y ON y.lang = cuts.lang AND y.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
WHERE NOT EXISTS (
    FROM counts longer
    WHERE longer.lang = scored.lang AND longer.width > 2 AND longer.phrase != scored.phrase
      AND 100 * longer.f >= 80 * a
      AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ')
)
QUALIFY rank <= 2000
"""

SEEN_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )) AS following_words
    FROM words
),
judged AS (
    SELECT *, place + 49 <= n AND min(doc_id) OVER (PARTITION BY following_words) < doc_id AS seen
    FROM windows
),
covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

INFILLING_SAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
           list_transform(
               range(4), lambda i: ('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT
           ) AS h
    FROM documents
),
cut AS (
    SELECT doc_id, whole, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(units[:low], ''), '') AS prefix,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1:], ''), '') AS suffix,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
