"""Train interpolated modified Kneser-Ney models, one per language, as a table of n-gram weights.

Follows Chen and Goodman ("An empirical study of smoothing techniques for language modeling", 1998).
With ``c`` the n-gram count, or at lower orders its continuation count (distinct preceding words):

    P(w | h) = (c(h w) - D(c) + freed(h) * P(w | shorter h)) / total(h)

where ``freed`` is the sum of a context's discounts ``D``. In log space this is the lower-order value,
plus a *back-off* weight if the context was seen, plus a *gain* if the n-gram was seen. A text's
log-probability is therefore the sum of the weights of all its n-grams, of every length from 0 to the
model order, so scoring needs a single join and no recursion.

Words are represented by 64-bit hashes. ``w0`` is an n-gram's last word, ``w1`` the one before, and so on.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.llm.batches import Columns, map_bounded_batches
from plotmill.llm.words import Words, hash_strings
from plotmill.operators.joins import lookup, broadcast_if_small, union_all
from plotmill.session import configured
from plotmill.storage import ScratchSpace

# Start- and end-of-text tokens. They contain spaces, so they cannot equal a real word.
_START, _END = hash_strings(pa.array(["<start of text>", "<end of text>"]))

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

MAX_ORDER = 8
_ROTATION = 7

# N-grams far outnumber contexts. When the context partitions are small enough, a shuffled hash join
# avoids sorting the n-grams.
_HASH_SMALL_PARTITIONS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}


def train(training_docs: DataFrame, order: int, scratch: ScratchSpace) -> DataFrame:
    """Return the ``weight`` of each n-gram ``key``, stored in ``scratch``. Weights with the same key are additive.

    Every row of ``training_docs`` contributes to the model for its ``lang``. No n-grams are pruned. An
    out-of-vocabulary word is treated as one extra word in the uniform distribution that unigrams back off to.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    with configured(training_docs.sparkSession, _HASH_SMALL_PARTITIONS):
        return _compute_weights(training_docs, order, scratch)


def _compute_weights(
    training_docs: DataFrame, order: int, scratch: ScratchSpace
) -> DataFrame:
    word_cols = [f"w{offset}" for offset in range(order)]
    schema = ", ".join(f"{name} bigint" for name in ["language", *word_cols])
    ngrams = map_bounded_batches(
        training_docs.select("text", "lang"),
        partial(_extract_longest_ngrams, order=order),
        schema,
    )
    counts = {}
    for length in range(order, 0, -1):
        counts[length] = ngrams = scratch.keep(
            ngrams.groupBy("language", *word_cols[:length]).count()
        )

    weights, lower_order = [], None
    for length in range(1, order + 1):
        ngram_cols = ["language", *word_cols[:length]]
        context_cols = ["language", *word_cols[1:length]]
        discounted = _with_discount(counts[length])
        contexts = scratch.keep(
            discounted.groupBy(context_cols).agg(
                expr("sum(count) AS total"),
                expr("sum(discount) AS freed"),
                expr("count(*) AS n_followers"),
            )
        )
        ratios = scratch.keep(
            lookup(discounted, contexts, context_cols, "inner").selectExpr(
                f"{_key_sql(ngram_cols)} AS key",
                f"{_key_sql(ngram_cols[:-1])} AS suffix",
                "float((count - discount) / freed) AS share",
                *(["freed / total AS back_off"] if length < order else []),
            )
        )
        scratch.discard(counts[length])
        if lower_order is None:
            lower_order = contexts.selectExpr(
                "language AS key", "1 / (n_followers + 1) AS probability"
            )
            weights.append(
                lower_order.selectExpr("key", "float(ln(probability)) AS weight")
            )
        lower_order = scratch.keep(
            lookup(
                ratios,
                lower_order.selectExpr("key AS suffix", "probability"),
                ["suffix"],
                "inner",
            ).selectExpr(
                "key",
                "float(log1p(share / probability)) AS weight",
                *(
                    ["back_off * (share + probability) AS probability"]
                    if length < order
                    else []
                ),
            )
        )
        scratch.discard(ratios)
        weights.append(lower_order.select("key", "weight"))
        weights.append(
            contexts.selectExpr(
                f"{_key_sql(context_cols)} AS key", "float(ln(freed / total)) AS weight"
            )
        )
    return union_all(weights)


class Ngrams:
    """The n-grams ending at each word and end-of-text token in a batch of documents.

    Text is ASCII-lowercased. A text with no words has no n-grams. A null language is treated as the
    empty string.
    """

    def __init__(self, docs: pa.RecordBatch, order: int):
        words = Words.of(pc.ascii_lower(docs["text"]))
        self.n_words = words.sizes
        n_tokens = words.sizes + (words.sizes > 0)
        self.owners = np.repeat(np.arange(docs.num_rows), n_tokens)
        self.languages = hash_strings(docs["lang"])[self.owners]
        tokens = np.insert(words.hashes, words.bounds[1:][words.sizes > 0], _END)
        positions = (
            np.arange(len(tokens)) - (np.cumsum(n_tokens) - n_tokens)[self.owners]
        )
        self.words = [
            np.where(positions < offset, _START, np.roll(tokens, offset))
            for offset in range(order)
        ]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys whose weights sum to each document's log-probability, and each key's document index.

        A document's initial contexts consist of start tokens. Every later context is already included
        as an n-gram ending at the previous word.
        """
        doc_starts = np.flatnonzero(np.diff(self.owners, prepend=-1))
        ngram_keys = [self.languages]
        start_keys = [self.languages[doc_starts]]
        for offset, words in enumerate(self.words):
            ngram_keys.append(ngram_keys[-1] ^ _rotate_left(words, offset))
            start_keys.append(start_keys[-1] ^ _rotate_left(_START, offset))
        start_keys = start_keys[1:-1]
        doc_indices = [self.owners] * len(ngram_keys) + [self.owners[doc_starts]] * len(
            start_keys
        )
        return np.concatenate(ngram_keys + start_keys).view(np.int64), np.concatenate(
            doc_indices
        )


def _extract_longest_ngrams(docs: pa.RecordBatch, order: int) -> Columns:
    ngrams = Ngrams(docs, order)
    return [column.view(np.int64) for column in (ngrams.languages, *ngrams.words)]


def _rotate_left(hashes: np.ndarray, offset: int) -> np.ndarray:
    bits = _ROTATION * (offset + 1)
    return hashes << np.uint64(bits) | hashes >> np.uint64(64 - bits)


def _key_sql(columns: Sequence[str]) -> str:
    """Build SQL for the same key as ``Ngrams.keys`` from a language column and word columns, last word first."""
    language, *words = columns
    rotations = zip(words, range(_ROTATION, 64, _ROTATION))
    return " ^ ".join(
        [
            language,
            *(
                f"(({word} << {bits}) | ({word} >>> {64 - bits}))"
                for word, bits in rotations
            ),
        ]
    )


def _with_discount(counts: DataFrame) -> DataFrame:
    """Add each n-gram's ``discount``, estimated per language from the number of n-grams with counts 1 to 4."""
    estimates_sql = ", ".join(
        f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in (1, 2, 3)
    )
    fallback_sql = ", ".join(f"double({discount})" for discount in FALLBACK_DISCOUNTS)
    discounts = (
        counts.groupBy("language")
        .agg(*(expr(f"count_if(count = {k}) AS n{k}") for k in (1, 2, 3, 4)))
        .selectExpr("language", f"array({estimates_sql}) AS estimates")
        .selectExpr(
            "language",
            f"if(forall(estimates, d -> d > 0), estimates, array({fallback_sql})) AS discounts",
        )
    )
    joined = lookup(counts, broadcast_if_small(discounts, "64"), ["language"], "inner")
    return joined.withColumn(
        "discount", expr("discounts[int(least(count, 3)) - 1]")
    ).drop("discounts")
