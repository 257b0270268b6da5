"""Tests that word-by-word encoding produces the same token IDs as encoding the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import tokens
from tests.llm.corpus import reference_token_ids, generate_text
from tests.support import read_rows

FRAGMENTS = [
    *"aZé9 \n\t\r\x0b\x1c\x85\xa0 　 .,'’!\0中я😀",
    *("  ", "\n\n", "'s", "'ll", " the", "<|endoftext|>", "<|", "é"),
]
texts_strategy = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5
)


def encode_to_lists(encoder, batch, eos_id=None):
    ids, offsets = encoder.encode(
        pa.array(["skipped", *batch], pa.string())[1:], eos_id
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@given(texts_strategy)
@settings(max_examples=1500, deadline=None, database=None)
def test_encoding_matches_reference_for_mixed_whitespace_letters_and_special_tokens(
    batch,
):
    encoder = tokens.encoder_for(tokens.resolve_tokenizer_path())
    assert encode_to_lists(encoder, batch, 7) == [
        [*reference_token_ids(text), 7] for text in batch
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_both_tokenizers_match_reference_on_sample_documents(tiny_data, name):
    batch = [row["text"] for row in read_rows(tiny_data, "documents")]
    encoder = tokens.TextEncoder(tokens.resolve_tokenizer_path(name))
    assert encode_to_lists(encoder, batch) == [
        reference_token_ids(text, name) for text in batch
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5000)
    encoder = tokens.TextEncoder(tokens.resolve_tokenizer_path())
    for seed in range(10):
        assert encode_to_lists(encoder, [generate_text(seed)]) == [
            reference_token_ids(generate_text(seed))
        ]


def test_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        tokens.resolve_tokenizer_path()
