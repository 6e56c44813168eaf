"""Deduplicate substrings across documents using relative Lempel-Ziv parsing.

Parsing every document against every block of the corpus would take quadratic time, so text is
partitioned into blocks by content and compared only within blocks that can contain a match.

1. A window's *anchor* is its minimizer: the smallest hash among its word n-grams. Identical windows
   have the same anchor. Adjacent windows usually share one too, and are merged into a *passage*.
2. Passages whose anchor occurs in only one document are pruned. Only their positions are shuffled.
3. The remaining passages are grouped by anchor into reference blocks and factorized at word level.
4. Skewed anchors, with too many passages for one block, are first reduced across many tasks.

Hashes only determine the block. Duplicates are confirmed by comparing the actual words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.llm.batches import (
    ROW_KEY,
    VARIANT,
    Columns,
    as_bytes,
    select_keyed_text,
    map_groups,
    map_bounded_batches,
    temp_column_name,
    with_arrow_columns,
)
from plotmill.llm.reference_block import ReferenceBlock
from plotmill.llm.words import (
    IS_SPACE,
    Words,
    merge_ranges,
    ngram_hashes,
    mix64,
    find_true_runs,
)
from plotmill.operators.joins import lookup, union_all
from plotmill.storage import checkpoint, phases

_SPAN_SCHEMA = "doc_id bigint, variant bigint, start int, end int"
_ANCHORED_SPAN_SCHEMA = f"{_SPAN_SCHEMA}, anchor bigint"
_PASSAGE_SCHEMA = f"{_ANCHORED_SPAN_SCHEMA}, text string"
_NO_ANCHOR = np.uint64(2**64 - 1)


def remove_duplicate_spans(
    docs: DataFrame, window: int = 50, crowd: int = 1000
) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence also found in a document with a smaller ``doc_id``.

    Windows are matched against the original input, before any removal. Adds ``n_words`` (the original
    count), ``n_removed`` and ``removed_spans`` (half-open ranges of word indices). Whitespace after
    a removed span is also removed; all other whitespace is preserved. ``crowd`` is the skew threshold:
    it limits the passages per anchor grouped into one task, and does not affect the result.

    Null and empty texts have no words and are left unchanged. Duplicates within a document, or between
    rows with the same id, are not removed. Rows with a null id are left unchanged and never matched.
    """
    variant_col = temp_column_name()
    spans_col = temp_column_name()
    duplicates = find_duplicate_spans(docs, window, crowd).toDF(
        "doc_id", variant_col, spans_col
    )
    joined = lookup(
        docs.withColumn(variant_col, expr(VARIANT)), duplicates, ["doc_id", variant_col]
    )
    schema = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start int, end int>>"
    return with_arrow_columns(joined, _remove_spans, schema, "text", spans_col).drop(
        variant_col, spans_col
    )


def find_duplicate_spans(
    docs: DataFrame, window: int = 50, crowd: int = 1000
) -> DataFrame:
    """Return the row key and ``spans`` of each document that repeats text from an earlier one. Spans may overlap."""
    if window < 2 or crowd < 1:
        raise ValueError(
            "A window needs at least two words, and a block at least one passage."
        )
    texts = select_keyed_text(docs).where("doc_id IS NOT NULL")
    with phases(docs.sparkSession) as scratch:
        positions = scratch.keep(
            map_bounded_batches(
                texts, partial(_locate_passages, window=window), _ANCHORED_SPAN_SCHEMA
            )
        )
        candidates = scratch.keep(
            _filter_shared_anchors(positions)
            .groupBy(*ROW_KEY)
            .agg(expr("collect_set(struct(start, end, anchor, n_passages)) AS places"))
        )
        passages = scratch.keep(
            map_bounded_batches(
                texts.join(candidates, list(ROW_KEY)),
                _extract_passages,
                f"{_PASSAGE_SCHEMA}, n_passages bigint",
            )
        )

        spans, non_skewed = [], []
        while True:
            non_skewed.append(
                passages.where(f"n_passages <= {crowd}").drop("n_passages")
            )
            skewed = passages.where(f"n_passages > {crowd}")
            if skewed.isEmpty():
                break
            reduced = scratch.keep(_reduce_skewed_passages(skewed, window))
            spans.append(reduced.where("anchor IS NULL").drop("anchor", "text"))
            passages = scratch.keep(
                _filter_shared_anchors(reduced.where("anchor IS NOT NULL"))
            )

        spans.append(
            map_groups(
                union_all(non_skewed),
                "anchor",
                partial(_find_passage_duplicates, window=window),
                _SPAN_SCHEMA,
            )
        )
        return checkpoint(
            union_all(spans)
            .groupBy(*ROW_KEY)
            .agg(expr("collect_set(struct(start, end)) AS spans"))
        )


def _filter_shared_anchors(passages: DataFrame) -> DataFrame:
    """Keep passages whose anchor occurs in multiple documents, and add the per-anchor count ``n_passages``."""
    shared_anchors = (
        passages.groupBy("anchor")
        .agg(
            expr("count(*) AS n_passages"), expr("min(doc_id) < max(doc_id) AS shared")
        )
        .where("shared")
    )
    return lookup(passages, shared_anchors.drop("shared"), ["anchor"], "inner")


def _reduce_skewed_passages(skewed: DataFrame, window: int) -> DataFrame:
    """Factorize skewed passages batch by batch, adding each anchor's earliest passage as a reference.

    Output rows with a null anchor are confirmed duplicate spans. The remaining windows are returned
    as passages with new anchors, derived from the n-grams absent from the earliest passage. Identical
    windows therefore stay in the same group, while partial matches are split across groups.
    """
    earliest = skewed.groupBy("anchor").agg(
        expr("min(struct(doc_id, text)) AS earliest")
    )
    joined = lookup(skewed, earliest, ["anchor"], "inner")
    return map_bounded_batches(
        joined, partial(_find_skewed_passage_duplicates, window=window), _PASSAGE_SCHEMA
    )


def _locate_passages(docs: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(docs["text"])
    anchors = _sliding_min(ngram_hashes(words.hashes, _anchor_length(window)), window)
    starts, ends = _group_windows_by_anchor(words.starts_run(window), anchors, window)
    return *_to_document_spans(docs, words, starts, ends), anchors[starts].view(
        np.int64
    )


def _extract_passages(docs: pa.RecordBatch) -> Columns:
    words = Words.of(docs["text"])
    row_indices = pc.list_parent_indices(docs["places"]).to_numpy()
    start, end, anchor, n_passages = docs["places"].flatten().flatten()
    texts = words.excerpts(
        words.bounds[row_indices] + start.to_numpy(),
        words.bounds[row_indices] + end.to_numpy(),
    )
    return (
        *(docs[key].take(row_indices) for key in ROW_KEY),
        start,
        end,
        anchor,
        texts,
        n_passages,
    )


def _find_passage_duplicates(passages: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(passages["text"])
    starts, ends = find_true_runs(
        ReferenceBlock(words, passages["doc_id"].to_numpy()).repeated_windows(window)
    )
    return _to_document_spans(passages, words, starts, ends + window - 1)


def _find_skewed_passage_duplicates(passages: pa.RecordBatch, window: int) -> Columns:
    anchors = passages["anchor"].to_numpy()
    unique_anchors, first_indices = np.unique(anchors, return_index=True)
    earliest_ids, earliest_texts = passages["earliest"].take(first_indices).flatten()
    words = Words.of(pa.concat_arrays([passages["text"], earliest_texts]))
    block = ReferenceBlock(
        words, np.r_[passages["doc_id"].to_numpy(), earliest_ids.to_numpy()]
    )
    is_duplicate = block.repeated_windows(window)
    in_earliest = words.owners >= passages.num_rows

    old_anchors = np.r_[anchors, unique_anchors].view(np.uint64)[words.owners]
    salted_hashes = mix64(
        ngram_hashes(words.hashes, _anchor_length(window)) + old_anchors
    )
    is_seen = np.isin(
        salted_hashes,
        salted_hashes[in_earliest & words.starts_run(_anchor_length(window))],
    )
    min_unseen_hashes = _sliding_min(
        np.where(is_seen, _NO_ANCHOR, salted_hashes), window
    )
    window_hashes = mix64(ngram_hashes(words.hashes, window) + old_anchors)
    new_anchors = np.where(
        min_unseen_hashes == _NO_ANCHOR, window_hashes, min_unseen_hashes
    )

    duplicate_starts, duplicate_ends = find_true_runs(is_duplicate & ~in_earliest)
    starts, ends = _group_windows_by_anchor(
        words.starts_run(window) & ~is_duplicate & ~in_earliest, new_anchors, window
    )
    unresolved_columns = pa.array(new_anchors[starts].view(np.int64)), words.excerpts(
        starts, ends
    )
    return (
        *_to_document_spans(
            passages,
            words,
            np.r_[starts, duplicate_starts],
            np.r_[ends, duplicate_ends + window - 1],
        ),
        *(
            pa.concat_arrays([column, pa.nulls(len(duplicate_starts), column.type)])
            for column in unresolved_columns
        ),
    )


def _anchor_length(window: int) -> int:
    """Return an anchor n-gram length long enough to be rare, but short enough for many adjacent windows to share."""
    return max(1, window // 4)


def _sliding_min(hashes: np.ndarray, window: int) -> np.ndarray:
    n_ngrams = window - _anchor_length(window) + 1
    covered = 1
    while covered < n_ngrams:
        step = min(covered, n_ngrams - covered)
        hashes = np.minimum(hashes, np.roll(hashes, -step))
        covered = covered + step
    return hashes


def _group_windows_by_anchor(
    mask: np.ndarray, anchors: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word ranges that each cover up to ``window`` consecutive selected windows with the same anchor."""
    window_starts = np.flatnonzero(mask)
    indices = np.arange(len(window_starts))
    window_anchors = anchors[window_starts]
    is_group_start = (np.diff(window_starts, prepend=-2) > 1) | (
        window_anchors != np.roll(window_anchors, 1)
    )
    is_group_start = (
        indices - np.maximum.accumulate(indices * is_group_start)
    ) % window == 0
    return (
        window_starts[is_group_start],
        window_starts[np.roll(is_group_start, -1)] + window,
    )


def _to_document_spans(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Convert ranges in ``words`` to row keys and document-relative word indices."""
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    offsets = -words.bounds[row_indices]
    if "start" in batch.schema.names:
        offsets += batch["start"].to_numpy()[row_indices]
    return (
        *(batch[key].take(row_indices) for key in ROW_KEY),
        starts + offsets,
        ends + offsets,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    deduped, n_words, removed = [], [], []
    for text, doc_spans in zip(as_bytes(texts), spans.to_pylist()):
        word_starts = np.r_[
            find_true_runs(~IS_SPACE[np.frombuffer(text, np.uint8)])[0], len(text)
        ]
        ranges = merge_ranges(
            [(span["start"], span["end"]) for span in doc_spans or ()]
        )
        byte_offsets = [
            0,
            *(word_starts[word_index] for pair in ranges for word_index in pair),
            len(text),
        ]
        deduped.append(
            b"".join(
                text[start:end]
                for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
            )
        )
        n_words.append(len(word_starts) - 1)
        removed.append(ranges)
    deduped = pa.array(
        deduped, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return (
        deduped.view(pa.string()),
        n_words,
        [sum(end - start for start, end in doc_spans) for doc_spans in removed],
        removed,
    )
