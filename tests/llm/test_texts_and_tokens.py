from __future__ import annotations

import json
import random
import re
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelframes.llm import tokens
from modelframes.llm.texts import Words, slice_by_bytes
from modelframes.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus import reference_token_ids, generate_prose

VOCABULARIES = "byte_bpe_50k.json", "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85  　'stdm.,!$Aé̸́İΣ東7😀\x00",
    "<|endoftext|>",
    "'ll",
    " the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
    | st.text(max_size=12),
    max_size=5,
)


@pytest.fixture(scope="module", params=VOCABULARIES)
def named_encoder(request):
    return request.param, Encoder(
        Path(tokenizer_path(request.param)).read_text(), end_id=1
    )


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(texts)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.of(texts)
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [decoded[first:end] for first, end in pairwise(words.bounds)] == [
        re.findall("[^ \t-\r]+", t) for t in texts
    ]
    assert (
        len(set(zip(decoded, words.hashes())))
        == len(set(decoded))
        == len(set(words.hashes()))
    )


def test_word_hashes_depend_on_every_byte_and_its_position():
    variants = [
        "a" * position + "b" + "a" * (99 - position) for position in range(100)
    ] + ["a" * n for n in range(1, 101)]
    assert len(set(Words.of(variants).hashes())) == 200


def test_slice_by_bytes_covers_batch_with_bounded_slices():
    texts = pa.array(["x" * 5000, *["y" * 100] * 40])
    parts = list(slice_by_bytes(texts, 2000))
    assert [row for part in parts for row in range(part.start, part.stop)] == list(
        range(41)
    )
    assert (
        parts[0] == slice(0, 1) and max(part.stop - part.start for part in parts) <= 4
    )
    assert not list(slice_by_bytes(texts[:0]))


@given(texts=TEXTS)
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    assert encoder._words_stand_alone
    assert encode_texts(encoder, texts) == [
        reference_token_ids(name, text, 1) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(named_encoder, monkeypatch):
    name, encoder = named_encoder
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 20_000)
    for seed in range(5):
        text = generate_prose(random.Random(seed), 400)
        assert encode_texts(encoder, [text]) == [reference_token_ids(name, text, 1)]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "Hello, world.\nAgain"
    tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert encode_texts(Encoder(json.dumps(config), 0), [text, ""]) == [expected, [0]]


def test_special_tokens_are_parsed_unless_specials_as_text_is_set(named_encoder):
    name, encoder = named_encoder
    texts = [
        "before <|endoftext|> after <|startoftext|> x",
        "one.\n\n<|endoftext|>\n\n two",
        "<|endof",
        "text|>",
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert encode_texts(encoder, texts) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    literal_encoder = Encoder(
        Path(tokenizer_path(name)).read_text(), 1, specials_as_text=True
    )
    special_id = tokenizer.token_to_id("<|endoftext|>")
    assert (
        special_id in encoder.encode(texts)[0]
        and special_id not in literal_encoder.encode(texts)[0]
    )
