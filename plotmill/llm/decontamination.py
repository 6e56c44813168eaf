"""Find benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Texts are normalised by lowercasing A-Z and collapsing each run of non-alphanumeric ASCII characters
to one space. Each sliding window of words in a benchmark item becomes a pattern, padded with a space
at both ends so that only whole words match. The corpus is scanned without a shuffle, and matches
are mapped back to offsets in the original text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from plotmill.llm.batches import (
    Columns,
    as_strings,
    map_bounded_batches,
    with_arrow_columns,
)
from plotmill.llm.words import merge_ranges
from plotmill.storage import checkpoint

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else 32 for byte in range(256)
).lower()

_RESULT_SCHEMA = """n_words bigint, n_hit bigint, item_ids array<string>,
    hit_spans array<struct<start int, end int, first_word int, end_word int>>, contaminated boolean"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    pattern_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Flag the spans of each document that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and the text columns in ``fields``, such as a question and an answer.
    A field with fewer than ``window`` words forms a single window. Adds ``n_words``, ``n_hit``,
    ``item_ids`` (distinct, sorted as strings), ``contaminated`` and ``hit_spans`` (half-open ranges,
    given both as code point offsets in the original text and as word indices).

    Each automaton holds about ``pattern_bytes`` of patterns and needs roughly 50 times that in memory.
    Larger benchmarks are sharded and the corpus is scanned once per shard, with identical results.

    Null and empty texts have no words, in both documents and items. Duplicate documents are evaluated
    independently, and duplicate items count once. Items with a null ID still match but are omitted
    from ``item_ids``.
    """
    texts_df = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    patterns_df = checkpoint(
        map_bounded_batches(
            texts_df,
            partial(_build_window_patterns, window=window),
            "item_id string, pattern binary",
        ).distinct()
    )
    n_bytes = patterns_df.selectExpr(
        "sum(length(pattern) + coalesce(length(item_id), 0))"
    ).first()[0]
    n_shards = max(1, math.ceil((n_bytes or 0) / pattern_bytes))
    for shard in range(n_shards):
        shard_df = patterns_df.where(
            f"pmod(xxhash64(item_id, pattern), {n_shards}) = {shard}"
        )
        scan = partial(
            _scan_texts,
            automaton=docs.sparkSession.sparkContext.broadcast(_automaton(shard_df)),
        )
        if shard == 0:
            docs = with_arrow_columns(docs, scan, _RESULT_SCHEMA, "text")
        else:
            docs = with_arrow_columns(
                checkpoint(docs), scan, _RESULT_SCHEMA, "text", "item_ids", "hit_spans"
            )
    return docs


def _normalise_text(text: str) -> bytes:
    return b" ".join([b"", *text.encode().translate(_NORMALISATION_TABLE).split(), b""])


def _build_window_patterns(items: pa.RecordBatch, window: int) -> Columns:
    item_ids, patterns = [], []
    for item_id, text in zip(items["item_id"].to_pylist(), as_strings(items["text"])):
        if words := _normalise_text(text).split():
            for start in range(max(1, len(words) - window + 1)):
                item_ids.append(item_id)
                patterns.append(b" ".join([b"", *words[start : start + window], b""]))
    return item_ids, patterns


def _automaton(patterns_df: DataFrame) -> ahocorasick.Automaton:
    """Build an automaton mapping each pattern to its word count and item IDs, with one character per byte."""
    item_ids_by_pattern = defaultdict(list)
    for item_id, pattern in patterns_df.collect():
        item_ids_by_pattern[pattern.decode("latin-1")] += (
            [] if item_id is None else [item_id]
        )
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, frozenset(item_ids)))
    automaton.make_automaton()
    return automaton


def _scan_texts(texts: pa.Array, *earlier: pa.Array, automaton: Broadcast) -> Columns:
    """Scan texts and merge the matches with ``earlier``, the item IDs and spans from previous shards."""
    previous_hits = (
        zip(*(column.to_pylist() for column in earlier))
        if earlier
        else [((), ())] * len(texts)
    )
    matcher, results = automaton.value, []
    for text, (item_ids, spans) in zip(as_strings(texts), previous_hits):
        normalised = _normalise_text(text)
        word_ranges = [(span["first_word"], span["end_word"]) for span in spans]
        if matches := (
            list(matcher.iter(normalised.decode("latin-1"))) if len(matcher) else []
        ):
            space_offsets = np.flatnonzero(np.frombuffer(normalised, np.uint8) == 32)
            end_indices = np.searchsorted(
                space_offsets, [offset for offset, _ in matches]
            ).tolist()
            word_ranges += [
                (end - n_words, end)
                for end, (_, (n_words, _)) in zip(end_indices, matches)
            ]
            item_ids = set(item_ids).union(
                *{matched_ids for _, (_, matched_ids) in matches}
            )
        word_ranges = merge_ranges(word_ranges)
        word_offsets = (
            [word.span() for word in WORD.finditer(text)] if word_ranges else []
        )
        spans = [
            (word_offsets[start][0], word_offsets[end - 1][1], start, end)
            for start, end in word_ranges
        ]
        n_hit = sum(end - start for start, end in word_ranges)
        results.append(
            (normalised.count(b" ") - 1, n_hit, sorted(item_ids), spans, n_hit > 0)
        )
    return list(zip(*results))
