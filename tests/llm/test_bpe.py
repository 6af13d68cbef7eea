import hashlib
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendlens.llm import tokens
from spendlens.llm.bpe import (
    decode_documents,
    encode_documents,
    find_chunk_boundaries,
    retokenize_boundary,
)
from spendlens.llm.queries import TOKENIZER_FILE, token_round_trip
from spendlens.llm.tokens import make_encoder, pack_ids, vocabulary_path
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, read_rows

TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json"]

EDGE_CASE_FRAGMENTS = [
    "the",
    " ",
    "  ",
    "\n",
    " ",
    "'s",
    "'",
    "É",
    "́",
    "<|endoftext|>",
    "12",
    ".",
    "Σ",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@cache
def tools(name: str):
    tokenizer_json = Path(vocabulary_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), make_encoder(tokenizer_json)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tools(name)[0].encode(text or "", add_special_tokens=False).ids


def test_word_cache_matches_reference_on_all_low_code_point_pairs(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 1000)
    encode = tools(TOKENIZER_FILE)[1]
    for first in map(chr, range(0x110)):
        text = " ".join(first + chr(second) for second in range(0x110))
        assert encode(text.encode()) == pack_ids(
            reference_token_ids(TOKENIZER_FILE, text)
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, database=None)
@given(chunks=st.lists(TEXT_STRATEGY, min_size=2, max_size=4))
def test_retokenize_boundary_matches_reference_for_any_split(name, chunks):
    encode = tools(name)[1]
    text = "".join(chunks).encode()
    ids, offset = bytearray(), 0
    for chunk in map(str.encode, chunks):
        retokenize_boundary(
            ids, encode(chunk), text, offset, offset + len(chunk), encode
        )
        offset += len(chunk)
    assert ids == pack_ids(reference_token_ids(name, text.decode()))


def test_chunk_boundaries_are_independent_of_passage_offset():
    rng = random.Random(5)
    passage = random_text(rng, 1500, "tá ré mi no lü ka")
    texts = [
        random_text(rng, 17) + passage,
        random_text(rng, 230) + passage + random_text(rng, 40),
    ]
    first_chunks, second_chunks = (
        {text[a:b].decode() for a, b in pairwise(boundaries)}
        for text, boundaries in find_chunk_boundaries(pa.array(texts))
    )
    assert sum(map(len, first_chunks & second_chunks)) > 0.8 * len(passage)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_and_decoded_text_match_reference(spark, name):
    rng = random.Random(7)
    passage = random_text(rng, 600)
    rows = [
        (n, random_text(rng, 10 * n) + passage + random_text(rng, 30)) for n in range(6)
    ] + edge_case_rows()
    encoded = encode_documents(
        with_conflicting_columns(documents(spark, rows)), vocabulary_path(name)
    )
    result = decode_documents(encoded, vocabulary_path(name)).collect()
    expected = [(doc_id, reference_token_ids(name, text)) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.token_ids, row.text) for row in result],
        [
            (n, len(ids), pack_ids(ids), tools(name)[0].decode(ids, False))
            for n, ids in expected
        ],
    )
    reused_bytes = [row.reused_bytes for row in result if row.doc_id in range(6)]
    assert min(reused_bytes) > len(passage) / 2
    assert_same_rows(
        encoded.coalesce(1).drop("reused_bytes"), [row[:3] for row in result]
    )


def test_decode_ignores_null_and_unknown_ids(spark):
    df = spark.createDataFrame([(None,), (pack_ids([10**6, 320]),)], "token_ids binary")
    decoded = decode_documents(df, vocabulary_path(TOKENIZER_FILE))
    assert [row.text for row in decoded.collect()] == ["", "a</w>"]


def test_sample_document_digests_match_reference(spark):
    expected = []
    for row in read_rows(data_dir("sf0.01"), "documents"):
        ids = reference_token_ids(TOKENIZER_FILE, row["text"])
        contents = [pack_ids(ids), tools(TOKENIZER_FILE)[0].decode(ids, False).encode()]
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(
        token_round_trip(spark, data_dir("sf0.01")).drop("reused_bytes"), expected
    )
