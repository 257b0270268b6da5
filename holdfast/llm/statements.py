"""DuckDB SQL reference implementations of selected corpus reports, not designed to scale."""

_LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS MATERIALIZED (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(
            unnest(regexp_split_to_array({_LOWERED_TEXT}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+'
        ) AS words
    FROM documents
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS MATERIALIZED (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size, unnest([
            array_to_string(words[start : start + size - 1], ' ')
            FOR start IN range(1, len(words) - size + 2)
        ]) AS phrase
        FROM pieces, range(1, 6) AS lengths (size)
    )
    GROUP BY ALL HAVING f >= 100
), cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS cut
    FROM counts AS candidate
    WHERE NOT EXISTS (
        FROM counts AS longer
        WHERE longer.lang = candidate.lang AND longer.f = candidate.f
            AND longer.size > candidate.size
            AND contains(' ' || longer.phrase || ' ', ' ' || candidate.phrase || ' ')
    )
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r, n,
        (1000 * a::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score, cut
    FROM cuts
    JOIN sizes USING (lang)
    JOIN counts AS head
        ON head.lang = cuts.lang AND head.phrase = array_to_string(words[: cut], ' ')
    JOIN counts AS tail
        ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[cut + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score, cut
FROM scored
QUALIFY rank <= 2000
"""

SOURCE_DIVERGENCE_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source, {_LOWERED_TEXT} AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT document, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term,
        1 + 1000000000 * (count(*) + 1)::HUGEINT // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT document) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS MATERIALIZED (
    SELECT lang, source, term, q, coalesce(found, 0) AS count,
        1 + 1000000000 * (count + 1)::HUGEINT
            // sum(count + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS found FROM uses GROUP BY ALL)
        USING (lang, source, term)
), sums AS (
    SELECT lang, one.source, other.source AS item,
        sum((one.p - other.p) * (one.p - other.p) // other.p) AS value
    FROM shares AS one JOIN shares AS other USING (lang, term)
    GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
"""

EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        list_cosine_similarity(query.vector, candidate.vector) AS score
    FROM usable AS query JOIN usable AS candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""
