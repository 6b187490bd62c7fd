"""Tests that the backtracking BPE encoder matches standard merge-based BPE."""

import hashlib
import os
import random
import struct
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from farelane.llm import bpe, queries
from tests.llm.corpora import corpus, make_edge_case_rows

WITH_WORD_ENDS = "word_bpe_49k.json"
LOSSLESS = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aZ09 .,'!<|>\n\t\x00\x1c\x85  éÉßİΣσǅ́½日🙂",
    *(
        "  ",
        "'s",
        "'LL",
        " the",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@cache
def both(name: str) -> tuple[bpe.Codec, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.Codec(path), Tokenizer.from_file(path)


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", [WITH_WORD_ENDS, LOSSLESS])
@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec, tokenizer = both(name)
    encoded = codec.encode(pa.array(texts))
    decoded = codec.decode(encoded).cast(pa.string()).to_pylist()
    expected = [reference_round_trip(tokenizer, text) for text in texts]
    assert list(zip(encoded.to_arrow().to_pylist(), decoded)) == [
        (packed(ids), text) for ids, text in expected
    ]


@pytest.mark.parametrize("seed", range(10))
def test_backtracking_matches_standard_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    vocab, merges = {"a": 0, "b": 1}, []
    while len(merges) < 40:
        left, right = rng.choices(list(vocab), k=2)
        if left + right not in vocab and len(left + right) < 8:
            vocab[left + right] = len(vocab)
            merges.append((left, right))
    encoder = bpe.BacktrackingEncoder(
        {"a": 0, "b": 1},
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges],
        len(vocab),
    )

    for _ in range(200):
        tokens = rng.choices("aab", k=rng.randint(1, 30))
        actual = encoder.encode("".join(tokens))
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        assert actual == [vocab[token] for token in tokens]


def test_very_long_word_matches_reference_tokenizer():
    codec, tokenizer = both(WITH_WORD_ENDS)
    for word in ("a" * 50_000, "".join(random.Random(1).choices("etaoin", k=50_000))):
        assert codec.encode(pa.array([word])).data.tobytes() == packed(
            reference_round_trip(tokenizer, word)[0]
        )


@pytest.mark.parametrize("as_bytes", [False, True])
def test_edge_case_rows_round_trip(spark, as_bytes):
    codec, _ = both(LOSSLESS)
    rows = make_edge_case_rows(long_words=5_000)
    result = bpe.decode(
        bpe.encode(corpus(spark, rows), codec, packed=as_bytes), codec
    ).collect()
    assert [(row.doc_id, row.decoded_text) for row in result] == [
        (id_, text or "") for id_, text in rows
    ]
    assert all(
        row.n_tokens * (4 if as_bytes else 1) == len(row.token_ids) for row in result
    )
    assert {row.computed for row in result} == {"mine"}


def test_null_token_ids_decode_to_empty_string(spark):
    df = spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids")
    assert bpe.decode(df, both(WITH_WORD_ENDS)[0]).first().decoded_text == ""


def test_token_digests_query_matches_reference_tokenizer(
    spark, sample_source, documents
):
    _, tokenizer = both(WITH_WORD_ENDS)
    actual = {
        row[0]: row[1:] for row in queries.token_digests(spark, sample_source).collect()
    }
    rows = documents.collect()
    encodings = tokenizer.encode_batch(
        [row.text for row in rows], add_special_tokens=False
    )
    for row, encoding in zip(rows, encodings):
        decoded = tokenizer.decode(encoding.ids, skip_special_tokens=False).encode()
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed(encoding.ids), decoded)
        )
        assert actual[row.doc_id] == (len(encoding.ids), *digests)


def test_rejects_non_byte_level_tokenizer(tmp_path):
    Tokenizer(models.BPE()).save(str(tmp_path / "plain.json"))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(str(tmp_path / "plain.json"))
