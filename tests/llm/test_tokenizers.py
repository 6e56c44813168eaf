import base64
import hashlib
import json
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plotmill.llm import byte_bpe, queries
from plotmill.llm.token_counts import (
    UnigramCounter,
    count_tokens,
    count_tokens_by_group,
)
from plotmill.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "it's  we'LL\n\n\n 1234 <|endoftext|> ▁ �",
    "a" * 5000,
    " " * 300 + "x",
    "字" * 900,
]


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, resolve_vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=[queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def both(request):
    return byte_bpe.ByteBpe.from_rank_file(
        resolve_vocabulary_path(request.param)
    ), build_tiktoken_encoding(request.param)


@settings(deadline=None, max_examples=300)
@given(
    text=st.text() | st.text("ab 's\n\t1é.") | st.sampled_from(TOKENIZER_EDGE_CASES[1:])
)
def test_encoding_matches_tiktoken(both, text):
    tokenizer, reference = both
    assert tokenizer.encode(text).tolist() == reference.encode_ordinary(text)


def test_unicode_splitting_matches_tiktoken(both):
    tokenizer, reference = both
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in [*range(0xD800), *range(0xE000, 0x40000, 7)]
    )
    assert tokenizer.encode(text).tolist() == reference.encode_ordinary(text)


def test_bpe_round_trip_handles_edge_cases(spark):
    tokenizer = byte_bpe.ByteBpe.from_rank_file(
        resolve_vocabulary_path(queries.RANK_FILE)
    )
    rows = [
        *enumerate(TOKENIZER_EDGE_CASES),
        (None, "twice"),
        (None, "twice"),
        (99, "a long text " * 500_000),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "token_ids", "Decoded"
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs_df, tokenizer), tokenizer)
    assert_rows_equal(
        decoded_df.selectExpr("doc_id", "string(decoded)"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert byte_bpe.encode(docs_df.limit(0), tokenizer).isEmpty()

    token_ids_df = create_df(
        spark,
        "token_ids array<int>",
        [([0, 127],), (None,), ([0, None],), ([60_000],), ([-1],)],
    )
    assert [
        row.decoded for row in byte_bpe.decode(token_ids_df, tokenizer).collect()
    ] == [b"!\xc3", b"", None, None, None]


def test_round_trip_query_matches_tiktoken(spark, data_dir):
    reference = build_tiktoken_encoding(queries.RANK_FILE)
    expected = []
    for doc in read_sample_rows(data_dir, "documents"):
        token_ids = reference.encode_ordinary(doc["text"] or "")
        contents = struct.pack(
            f"<{len(token_ids)}I", *token_ids
        ), reference.decode_bytes(token_ids)
        expected.append(
            (
                doc["doc_id"],
                len(token_ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, data_dir), expected)


def build_unigram_model(scores: dict[str, float], byte_fallback: bool) -> bytes:
    encode_message = byte_bpe._encode_message
    pieces = [
        {1: b"<unk>", 3: 2},
        *({1: piece.encode(), 2: score} for piece, score in scores.items()),
    ]
    pieces += [{1: b"<0x%02X>" % byte, 3: 6} for byte in range(256 * byte_fallback)]
    model_specs = {
        2: encode_message({3: 1, 35: int(byte_fallback)}),
        3: encode_message({1: b"identity", 4: 0}),
    }
    return b"".join(
        encode_message({1: encode_message(piece)}) for piece in pieces
    ) + encode_message(model_specs)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("inner", ["abé", "abé▁"])
def test_token_counts_match_sentencepiece_with_ties_and_unknown_characters(
    byte_fallback, inner
):
    rng = random.Random(6)
    for _ in range(30):
        pieces = [
            "▁",
            *(
                rng.choice("ab▁") + "".join(rng.choices(inner, k=rng.randrange(4)))
                for _ in range(25)
            ),
        ]
        model = build_unigram_model(
            {piece: -float(rng.randint(1, 4)) for piece in pieces}, byte_fallback
        )
        texts = [
            "".join(rng.choices("aaabbb é🌱", k=rng.randrange(25))) for _ in range(60)
        ]
        expected = SentencePieceProcessor(model_proto=model).encode(
            texts, num_threads=1
        )
        assert list(map(UnigramCounter(model).count, texts)) == list(map(len, expected))


@pytest.fixture(scope="module")
def counter():
    return UnigramCounter.from_file(resolve_vocabulary_path(queries.PIECE_FILE))


@pytest.fixture(scope="module")
def library_count(counter):
    """Return a reference token counter that runs the Hugging Face tokenizers Unigram model on unsplit text."""
    vocabulary = [
        ("<unk>", 0.0),
        *counter.scores.items(),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    model = {"type": "Unigram", "unk_id": 0, "vocab": vocabulary, "byte_fallback": True}
    tokenizer = Tokenizer.from_str(json.dumps({"model": model}))
    return lambda text: (
        len(tokenizer.encode(f" {text}".replace(" ", "▁"))) if text else 0
    )


def test_token_counts_handle_edge_cases(spark, counter, library_count):
    rows = [
        *enumerate(TOKENIZER_EDGE_CASES),
        (None, "twice"),
        (None, "twice"),
        (99, "a long text " * 50_000),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "n_tokens", "source"
    )
    expected = [(doc_id, library_count(text)) for doc_id, text in rows]
    assert_rows_equal(
        count_tokens(docs_df, counter).select("doc_id", "n_tokens"), expected
    )
    assert_rows_equal(
        count_tokens_by_group(docs_df, counter, "source"),
        [("mine", len(rows), sum(n for _, n in expected))],
    )
    assert_rows_equal(count_tokens_by_group(docs_df.limit(0), counter), [(0, 0)])


def test_token_count_query_matches_reference_tokenizer(spark, data_dir, library_count):
    expected = [
        (doc["doc_id"], library_count(doc["text"]))
        for doc in read_sample_rows(data_dir, "documents")
    ]
    assert_rows_equal(
        queries.token_counts(spark, data_dir).select("doc_id", "n_tokens"), expected
    )
