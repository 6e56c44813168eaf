"""Rank documents by their perplexity under n-gram models trained on trusted text.

The model grows with the trusted text, so it is kept as a table, sharded by n-gram. Each chunk of the
corpus (the ``piece`` column) sends each shard one packed request for the n-grams it needs, and gets
back a partial sum per document. The texts themselves are never shuffled. To avoid shard skew, the
corpus's most frequent n-grams are looked up map-side in a broadcast of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from plotmill.llm.batches import (
    ROW_KEY,
    Columns,
    select_keyed_text,
    map_batches,
    map_groups,
    map_bounded_batches,
    split_batches,
)
from plotmill.llm.kneser_ney import Ngrams, train
from plotmill.operators.joins import lookup, broadcast_if_small, union_all
from plotmill.storage import checkpoint, phases

# Maximum number of weights to broadcast. Candidates must reach the frequency threshold in at least one chunk.
MAX_FREQUENT_NGRAMS = 2**18
_LOCAL_FREQUENCY_THRESHOLD = 4

# Target number of weights and requests per shard. Within a shard, an n-gram is identified by a 40-bit
# fingerprint of its key, so at most two requests in a million get the wrong weight from a collision.
SHARD_ENTRIES = 2**21
_FINGERPRINT_BITS = 40
_POSITION_BITS = 63 - _FINGERPRINT_BITS

# Quantiles treat perplexities within about 0.1% of each other as ties.
_BINS_PER_NAT = 1000

_SCORED_SCHEMA = (
    "doc_id bigint, variant bigint, lang string, n_words bigint, log_probability double"
)
_RESPONSE_SCHEMA = (
    f"piece bigint, entries binary, roster array<struct<{_SCORED_SCHEMA}>>"
)


def classify(
    docs: DataFrame, trusted_docs: DataFrame, order: int = 2, keep_quantile: float = 0.9
) -> DataFrame:
    """Compute each document's ``perplexity`` and flag whether it is low enough for its language.

    Both DataFrames need ``text`` and ``lang``. Texts are split into two folds by hash, and each fold
    is scored by models trained on all trusted text in the other. This prevents train/test leakage,
    so trusted documents compare fairly with the rest.

    Returns the row key, ``lang``, ``n_words``, ``perplexity``, ``quantile`` (the fraction of the
    language's documents with a lower perplexity), ``bucket`` (``head``, ``middle`` or ``tail``, by
    tercile) and ``kept`` (the quantile is below ``keep_quantile``). Ties and duplicate rows share a
    quantile. A null ``lang`` is treated as a separate language. Perplexity is null for texts that are
    null or have no words (not kept), and for texts whose language has no model (kept).
    """
    fold_sql = "pmod(xxhash64(text), 2)"
    scored_folds = []
    for fold in (0, 1):
        with phases(docs.sparkSession) as scratch:
            weights = train(trusted_docs.where(f"{fold_sql} != {fold}"), order, scratch)
            scored_folds.append(
                checkpoint(score(docs.where(f"{fold_sql} = {fold}"), weights, order))
            )
    return with_quantiles(union_all(scored_folds), keep_quantile)


def score(docs: DataFrame, weights: DataFrame, order: int) -> DataFrame:
    """Return each document's row key, ``lang``, ``n_words`` and ``perplexity``, using weights from ``train``."""
    texts = select_keyed_text(docs, "CAST(lang AS string) AS lang")
    frequent, n_requests = _collect_frequent_weights(texts, weights, order)
    sc = docs.sparkSession.sparkContext
    n_shards = max(
        sc.defaultParallelism, (n_requests + weights.count()) // SHARD_ENTRIES
    )

    # Sort so that a retried task produces the same chunks and its responses still line up.
    requests = map_batches(
        texts.sortWithinPartitions(*ROW_KEY, "lang"),
        partial(
            _build_shard_requests,
            order=order,
            frequent=sc.broadcast(frequent),
            n_shards=n_shards,
        ),
        f"shard bigint, {_RESPONSE_SCHEMA}",
    )
    model = map_batches(
        weights,
        partial(_shard_weights, n_shards=n_shards),
        "shard bigint, entries binary",
    )
    responses = map_groups(
        union_all([requests, model]), "shard", _lookup_shard_weights, _RESPONSE_SCHEMA
    )
    return map_groups(
        responses, "piece", _sum_document_scores, _SCORED_SCHEMA
    ).selectExpr(
        *ROW_KEY,
        "lang",
        "n_words",
        "exp(-nullif(log_probability, 0) / (n_words + 1)) AS perplexity",
    )


def with_quantiles(scored: DataFrame, keep_quantile: float) -> DataFrame:
    """Add ``quantile``, ``bucket`` and ``kept``, using a per-language ``perplexity`` histogram of all documents."""
    binned = scored.withColumn("bin", expr(f"floor(ln(perplexity) * {_BINS_PER_NAT})"))
    quantiles = (
        binned.where("bin IS NOT NULL")
        .groupBy("lang", "bin")
        .count()
        .selectExpr(
            "lang",
            "bin",
            """(sum(count) OVER (PARTITION BY lang ORDER BY bin) - count)
                / sum(count) OVER (PARTITION BY lang) AS quantile""",
        )
    )
    return lookup(
        binned, broadcast_if_small(quantiles), ["lang", "bin"], nulls_match=True
    ).selectExpr(
        *scored.columns,
        "quantile",
        "CASE int(quantile * 3) WHEN 0 THEN 'head' WHEN 1 THEN 'middle' WHEN 2 THEN 'tail' END AS bucket",
        f"coalesce(quantile < {float(keep_quantile)}, n_words > 0) AS kept",
    )


def _collect_frequent_weights(
    texts: DataFrame, weights: DataFrame, order: int
) -> tuple[pd.Series, int]:
    """Return the weights of the corpus's most frequent n-grams by key, and the remaining n-gram count."""

    def count_ngrams(docs: pa.RecordBatch) -> Columns:
        keys, counts = np.unique(Ngrams(docs, order).keys()[0], return_counts=True)
        is_frequent = counts >= _LOCAL_FREQUENCY_THRESHOLD
        return [None, *keys[is_frequent].tolist()], np.r_[
            counts.sum(), counts[is_frequent]
        ]

    # The null key holds the total count. A histogram of the other keys gives the cutoff without a global sort.
    candidates = checkpoint(
        map_bounded_batches(
            texts.select("text", "lang"), count_ngrams, "key bigint, n bigint"
        )
        .groupBy("key")
        .agg(
            expr("sum(n) AS n"),
            expr("nvl2(key, floor(8 * log2(sum(n))), NULL) AS level"),
        )
    )
    histogram = candidates.groupBy("level").agg(count("key"), F.sum("n")).collect()
    n_keys = 0
    n_remaining = sum(n for level, _, n in histogram if level is None)
    min_level = None
    for level, n_level_keys, n in sorted(
        (row for row in histogram if row.level is not None), reverse=True
    ):
        if (n_keys := n_keys + n_level_keys) <= MAX_FREQUENT_NGRAMS:
            n_remaining, min_level = n_remaining - n, level
    keys = candidates.where(col("level") >= min_level).select("key")
    frequent_weights = (
        union_all([weights.join(broadcast(keys), "key"), keys]).toArrow().to_pandas()
    )
    return (
        frequent_weights.astype({"weight": "float64"}).groupby("key")["weight"].sum(),
        n_remaining,
    )


def _build_shard_requests(
    batches: Iterable[pa.RecordBatch], order: int, frequent: Broadcast, n_shards: int
) -> Iterator[Columns]:
    """For each chunk, yield one request per shard it needs, plus a ``roster`` row.

    The ``roster`` holds document metadata and the sums of broadcast weights. It passes through one shard unchanged.
    """
    for chunk_index, docs in enumerate(split_batches(batches)):
        chunk_id = TaskContext.get().partitionId() << 32 | chunk_index
        ngrams = Ngrams(docs, order)
        keys, doc_indices = ngrams.keys()
        positions = frequent.value.index.get_indexer(keys)
        is_frequent = positions >= 0
        sums = np.bincount(
            doc_indices[is_frequent],
            frequent.value.to_numpy()[positions[is_frequent]],
            docs.num_rows,
        )
        doc_rows = zip(
            *(docs[name].to_pylist() for name in (*ROW_KEY, "lang")),
            ngrams.n_words.tolist(),
            sums.tolist(),
        )
        yield [hash((chunk_id,)) % n_shards], [chunk_id], [None], [list(doc_rows)]
        shards, entries = _partition_by_shard(
            keys[~is_frequent], doc_indices[~is_frequent].astype(np.int32), n_shards
        )
        yield shards, [chunk_id] * len(shards), entries, [None] * len(shards)


def _shard_weights(
    batches: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[Columns]:
    def partition_buffer(buffer: list[pa.RecordBatch]) -> Columns:
        rows = pa.concat_batches(buffer)
        return _partition_by_shard(
            rows["key"].to_numpy(), rows["weight"].to_numpy(), n_shards
        )

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= SHARD_ENTRIES:
            yield partition_buffer(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield partition_buffer(buffer)


def _lookup_shard_weights(rows: pa.RecordBatch) -> Columns:
    """Join each shard's requests to its weights, and sum the weights per document."""
    responses = []
    for start, end in _group_bounds(rows["shard"].to_numpy()):
        shard_rows = list(
            zip(
                rows["piece"][start:end].to_pylist(),
                rows["entries"][start:end].to_pylist(),
            )
        )
        model_entries = [
            _unpack(entries, np.float32)
            for chunk_id, entries in shard_rows
            if chunk_id is None
        ]
        # A sentinel larger than any real fingerprint keeps the searchsorted results in bounds.
        fingerprints, positions = np.unique(
            np.concatenate(
                [[1 << _FINGERPRINT_BITS], *(fp for fp, _ in model_entries)]
            ),
            return_inverse=True,
        )
        weights = np.bincount(
            positions, np.concatenate([[0], *(w for _, w in model_entries)])
        )
        for chunk_id, entries in shard_rows:
            if chunk_id is not None and entries is not None:
                requested, doc_indices = _unpack(entries, np.int32)
                positions = np.searchsorted(fingerprints, requested)
                sums = np.bincount(
                    doc_indices,
                    weights[positions] * (fingerprints[positions] == requested),
                )
                entries = _pack(
                    np.flatnonzero(sums), sums[sums != 0].astype(np.float32)
                )
            responses.append(entries)
    is_request = rows["piece"].is_valid()
    return [
        column.filter(is_request)
        for column in (rows["piece"], pa.array(responses, pa.binary()), rows["roster"])
    ]


def _sum_document_scores(rows: pa.RecordBatch) -> Columns:
    *metadata_columns, frequent_sums = rows["roster"].flatten().flatten()
    totals = frequent_sums.to_numpy().copy()
    offset = 0
    for start, end in _group_bounds(rows["piece"].to_numpy()):
        for entries in rows["entries"][start:end].drop_null().to_pylist():
            doc_indices, sums = _unpack(entries, np.float32)
            totals[offset + doc_indices] += sums
        offset += len(rows["roster"][start:end].flatten())
    return *metadata_columns, totals


def _group_bounds(sorted_keys: np.ndarray) -> list[tuple[int, int]]:
    return list(
        pairwise([*np.flatnonzero(np.diff(sorted_keys, prepend=-1)), len(sorted_keys)])
    )


def _partition_by_shard(
    keys: np.ndarray, values: np.ndarray, n_shards: int
) -> tuple[list[int], list[bytes]]:
    """Partition keys by shard, returning the shard ids and each shard's packed fingerprints and values."""
    shards = (keys >> _FINGERPRINT_BITS) % n_shards
    fingerprints = keys & ((1 << _FINGERPRINT_BITS) - 1)
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    groups, packed = _group_bounds(shards[order]), []
    for start, end in groups:
        indices = order[start:end]
        # Sorting the fingerprints with their positions in the unused bits is several times faster than argsort.
        positions_fit = len(indices) < 1 << _POSITION_BITS
        positions = np.sort(
            fingerprints[indices] << _POSITION_BITS | np.arange(len(indices))
        ) % (1 << _POSITION_BITS)
        indices = indices[
            positions if positions_fit else np.argsort(fingerprints[indices])
        ]
        packed.append(_pack(fingerprints[indices], values[indices]))
    return [shards[order[start]] for start, _ in groups], packed


def _pack(sorted_keys: np.ndarray, values: np.ndarray) -> bytes:
    """Compress sorted integer keys and their 32-bit values.

    Delta-encoding the keys and splitting them into byte planes produces long runs of zeros.
    """
    planes = np.empty((12, len(values)), np.uint8)
    planes[:8] = np.diff(sorted_keys, prepend=0).view(np.uint8).reshape(-1, 8).T
    planes[8:] = values.view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes, value_type: type) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(12, -1)
    deltas, values = (
        np.stack(list(part), axis=1).ravel() for part in (planes[:8], planes[8:])
    )
    return np.cumsum(deltas.view(np.int64)), values.view(value_type)
