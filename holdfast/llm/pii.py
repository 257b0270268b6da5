"""Pseudonymize personally identifiable information (PII) using only Spark SQL.

Email addresses, IP addresses, personal names, phone numbers, card numbers, European IBANs and social
security numbers are replaced with surrogates of the same type, script, gender and format, derived
from a secret key. The mapping is one-to-one across the corpus: an entity gets the same surrogate
however it is formatted, and no two entities share one. See ``name_finding`` for name detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from holdfast.functions.expressions import evaluate_once, named, is_in
from holdfast.llm.documents import refresh_char_count
from holdfast.llm.name_finding import find_names
from holdfast.llm.pii_entities import (
    EXACT_FORMAT_ATTEMPTS,
    RELAXED_FORMAT_KINDS,
    generate_surrogate,
    normalize_mention,
    hmac_sha256,
    classify_mention,
    mention_pattern,
    format_like_mention,
)
from holdfast.operators.rows import rows_with, union_by_name
from holdfast.operators.skew import join_skewed
from holdfast.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_as_parquet,
)

MAX_ATTEMPTS = 64

_ENTITY_KEY_COLUMNS = ["kind", "identity"]
_SURROGATE_KEY_COLUMNS = ["kind", "surrogate"]
_COUNT_AGGREGATES = {
    "n_replaced": "int(count(surrogate))",
    "n_loosened": "int(count_if(loosened))",
}


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates, preserving all rows and columns.

    Adds ``n_replaced``, the number of replacements, and ``n_loosened``, the number that may not
    match the mention's exact format because nearly all values of that format were taken.

    Only documents containing a mention are materialized and shuffled, unless the table of detected
    names is too large to broadcast. Anyone with the key, or with access to the query plans built
    from it, can test guesses against the surrogates.

    Null texts and texts without mentions are unchanged, and long texts are searched in full. IDs
    are not used, so rows with null or duplicate IDs are all kept. If mentions overlap, the leftmost
    takes precedence. ``n_chars`` is recomputed, existing ``n_replaced`` and ``n_loosened`` columns
    are overwritten, and empty input returns no rows.
    """
    rows = documents.drop(*_COUNT_AGGREGATES).selectExpr(
        "struct(*) AS row", "coalesce(text, '') AS text"
    )
    rows = rows.selectExpr("*", "xxhash64(text) AS digest")
    names = find_names(rows)
    rows = join_skewed(
        rows, broadcast_if_small(names.by_text), ["digest"], "left"
    ).selectExpr("*", f"{evaluate_once(mention_pattern('text', 'names'))} AS pattern")
    has_mention = "IF(pattern = '', FALSE, text RLIKE pattern)"
    # Materialize so the generated row ID, which distinguishes duplicate rows, is stable across retries.
    matched_df = materialize_as_parquet(
        rows.filter(has_mention).selectExpr(
            "monotonically_increasing_id() AS number",
            "row",
            "pattern",
            "regexp_extract_all(text, pattern, 0) AS mentions",
        )
    )
    append_replacement = "(gap, replacement) -> gap || coalesce(replacement, '')"
    redacted_text = expr(
        f"array_join(zip_with(split(row.text, pattern), replacements, {append_replacement}), '')"
    )
    redacted_df = matched_df.join(
        _build_replacements(matched_df, names.genders, key), "number"
    ).select(
        col("row").withField("text", redacted_text).alias("row"), *_COUNT_AGGREGATES
    )
    unchanged_df = rows.filter(f"NOT {has_mention}").selectExpr(
        "row.*", *(f"0 {n}" for n in _COUNT_AGGREGATES)
    )
    return unchanged_df.union(
        refresh_char_count(redacted_df.select("row.*", *_COUNT_AGGREGATES))
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``identity``.

    Each attempt generates one candidate per unassigned entity. A candidate is rejected if it is
    already assigned, matches a real entity in the corpus, or was also generated for an identity that
    sorts earlier. After several failures the format is relaxed and ``loosened`` is set. A name with
    a ``gender`` is a given name. Known given names identify nobody, so they are permuted among
    themselves and never rejected.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    pending = entities = materialize(
        entities.select(*_ENTITY_KEY_COLUMNS, "gender").distinct()
    )
    real_identities = entities.filter("kind <> 'listed_name'").selectExpr(
        "kind", "identity AS surrogate"
    )
    assignments = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = materialize(_propose_surrogates(pending, key, attempt))
        reserved = union_by_name([*assignments, real_identities])
        if attempt:
            # Few entities remain on retries, so filter by their candidates to reduce the shuffle.
            reserved = rows_with(reserved, candidates.select(*_SURROGATE_KEY_COLUMNS))
        collisions = reserved.selectExpr(*_SURROGATE_KEY_COLUMNS, "TRUE AS clashes")
        is_min_identity = "identity = min(identity) OVER (PARTITION BY kind, surrogate)"
        validated = materialize(
            candidates.join(
                collisions.distinct(), _SURROGATE_KEY_COLUMNS, "left"
            ).selectExpr(
                *_ENTITY_KEY_COLUMNS,
                "gender",
                "surrogate",
                f"clashes IS NULL AND surrogate <> identity AND {is_min_identity} AS granted",
            )
        )
        is_relaxed = is_in(
            "kind", RELAXED_FORMAT_KINDS if attempt >= EXACT_FORMAT_ATTEMPTS else ()
        )
        accepted = validated.filter("granted")
        assignments.append(
            accepted.selectExpr(
                *_ENTITY_KEY_COLUMNS, "surrogate", f"{is_relaxed} AS loosened"
            )
        )
        pending = validated.filter("NOT granted").select(*_ENTITY_KEY_COLUMNS, "gender")
        if pending.isEmpty():
            return union_by_name(assignments)
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate of their format"
    )


def _propose_surrogates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    entity_seed = hmac_sha256(key, f"concat_ws(':', kind, '{attempt}', identity)")
    # Seed the domain separately so emails that share a domain also share a surrogate domain.
    domain_seed = hmac_sha256(key, "'domain:' || substring_index(identity, '@', -1)")
    surrogate = generate_surrogate(
        "kind", "identity", "gender", "seeds[0]", "seeds[1]", key, attempt
    )
    seeded = entities.selectExpr(
        "*", f"{evaluate_once(f'array({entity_seed}, {domain_seed})')} AS seeds"
    )
    return seeded.selectExpr(*entities.columns, f"{surrogate} AS surrogate")


def _build_replacements(
    matched_df: DataFrame, genders: DataFrame, key: bytes
) -> DataFrame:
    """Return the replacement strings, in mention order, and the counts for each row ``number``."""
    mentions = (
        matched_df.selectExpr("number", "posexplode(mentions) AS (place, mention)")
        .selectExpr("*", f"{evaluate_once(classify_mention('mention'))} AS kind")
        .selectExpr("*", f"{normalize_mention('kind', 'mention')} AS identity")
    )
    entities = (
        mentions.select(*_ENTITY_KEY_COLUMNS)
        .dropna()
        .distinct()
        .join(genders, "identity", "left")
    )
    replacement = f"IF(kind IS NULL, mention, {format_like_mention('kind', 'mention', 'surrogate')}) AS text"
    joined_df = join_skewed(
        mentions, assign_surrogates(entities, key), _ENTITY_KEY_COLUMNS, "left"
    )
    replacements_agg = {
        "replacements": "sort_array(collect_list(struct(place, text))).text"
    }
    return (
        joined_df.selectExpr("*", replacement)
        .groupBy("number")
        .agg(*named(replacements_agg | _COUNT_AGGREGATES))
    )
