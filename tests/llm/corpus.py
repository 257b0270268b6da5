"""Synthetic documents and helpers for the corpus tests."""

import itertools
import random
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from holdfast.llm.tokens import resolve_tokenizer_path

COMMON_WORDS = {
    "en": "the of and to a in is that it was for on are as with".split(),
    "de": "der die und den von zu das mit sich des auf für ist im dem".split(),
}
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvw" for vowel in "aeiou"]

# Column names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = """
    _digest _lane _start count digest fingerprint group ids kept key kind length n_loosened
    n_replaced n_words number offset pattern piece rank row shard size slot spans start tokens
    """.split() + ["with.dot and space"]


def generate_text(seed, num_words=120, lang="en"):
    """Generate random sentences in which about a third of the words are ``lang`` stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    words = iter([generate_word() for _ in range(num_words)])
    sentences = iter(lambda: " ".join(itertools.islice(words, 12)), "")
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark, texts, num_partitions=3, **extra_columns):
    """Create a DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    table = pa.table({"doc_id": ids, "text": texts, **extra_columns})
    return spark.createDataFrame(table).repartition(num_partitions)


LONG_TEXT = generate_text("long", 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, generate_text("twice")),
    (5, generate_text("twice")),
    (6, generate_text("one of an id")),
    (6, generate_text("another of that id")),
    (None, generate_text("nameless")),
    (None, None),
    (-7, generate_text("twice")),
    (2**63 - 1, "\0 naïve 😀 " + generate_text("last")),
]


def make_edge_case_documents(spark):
    """Create a DataFrame of edge-case documents.

    Covers nulls, blanks, a very long text, duplicate rows and IDs, and column name collisions.
    """
    num_rows = len(EDGE_CASE_ROWS)
    clashing_columns = dict.fromkeys(CLASHING_COLUMNS, ["theirs"] * num_rows)
    null_columns = {
        "lang": pa.nulls(num_rows, pa.string()),
        "n_chars": pa.nulls(num_rows, pa.int64()),
    }
    return documents(spark, EDGE_CASE_ROWS, **null_columns, **clashing_columns)


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as a list of tuples in deterministic order."""
    return sort_null_safe(tuple(row) for row in df.select(*columns).collect())


def sort_null_safe(rows):
    """Sort tuples that may contain None."""
    return sorted(rows, key=repr)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text, name="byte_bpe_50k.json"):
    """Return the token IDs from encoding the full text directly with the tokenizer."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    """Decode a binary ``ids`` value into a list of token IDs."""
    return np.frombuffer(packed_ids, "<u4").tolist()
