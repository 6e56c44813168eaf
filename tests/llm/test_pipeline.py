import random

import corpus_pipeline
from plotmill.llm import byte_bpe, queries
from plotmill.llm.vocabularies import resolve_vocabulary_path
from plotmill.storage import checkpoint
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [" ".join(generate_words(rng, 150)) + "." for _ in range(30)]
    low_quality_texts = [" | ".join(generate_words(rng, 80)) for _ in range(10)]
    benchmark_text = " ".join(generate_words(rng, 20))
    # The token is synthetic, not a real credential.
    secret_template = (
        " ".join(generate_words(rng, 90))
        + ' token = "{}" '
        + " ".join(generate_words(rng, 90))
        + "."
    )
    texts = [
        *clean_texts,
        *low_quality_texts,
        secret_template.format(rng.randbytes(20).hex()),
        *EDGE_CASE_TEXTS,
        clean_texts[0],
        clean_texts[1],
    ]
    texts += [
        " ".join(apply_random_edits(rng, clean_texts[2].split(), 1)),
        f"{' '.join(generate_words(rng, 99))} {benchmark_text}.",
    ]
    rows = [(doc_id, text, "en", None, None) for doc_id, text in enumerate(texts)]
    tables = {
        "documents": add_conflicting_columns(
            create_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[3]]), "kept", "contaminated"
        ),
        "labels": create_df(
            spark,
            "doc_id bigint, quality int",
            [(doc_id, int(doc_id < 30)) for doc_id in range(10, 35)],
        ),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(1, benchmark_text)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    tokenizer = byte_bpe.ByteBpe.from_rank_file(
        resolve_vocabulary_path(queries.RANK_FILE)
    )
    result_df = byte_bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), tokenizer)
    assert_rows_equal(
        result_df.selectExpr("doc_id", "string(decoded)"),
        [*enumerate(clean_texts), (40, secret_template.format("[SECRET]"))],
    )


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, data_dir):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "word " * 1_000_000])
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows + [(None,) * 5] * 2),
        "n_secrets",
        "token_ids",
        "variant",
    )
    for (name, stage), expected_count in zip(
        corpus_pipeline.STAGES, [0, 8, 9, 9, 9], strict=True
    ):
        result_df = checkpoint(stage(spark, docs_df, data_dir))
        assert result_df.count() == expected_count
        assert name == "byte_bpe" or result_df.dtypes == docs_df.dtypes[:5]
        assert stage(spark, docs_df.limit(0), data_dir).isEmpty()
