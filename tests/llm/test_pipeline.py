"""Stage-by-stage tests for the corpus pipeline. All texts and credentials are synthetic."""

import random

import corpus_pipeline
from tests.llm.corpus import with_conflicting_columns, words
from tests.support import assert_same_rows, create_df, collect_sorted
from wattledger.llm.encoding import decode
from wattledger.llm.queries import load_tokenizer_model
from wattledger.runtime import materialize_as_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS_SCHEMA = "item_id long, text string"


def write_tables(spark, data_dir, documents=(), labels=(), benchmark=()) -> str:
    create_df(spark, DOCUMENTS_SCHEMA, *documents).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id long, quality int", *labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, ITEMS_SCHEMA, *benchmark).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_filters_or_transforms_expected_documents(spark, tmp_path):
    rng = random.Random(11)
    clean = [" ".join(words(rng, 80, 300)) for _ in range(24)]
    texts = dict(enumerate(clean[:20])) | {
        20: None,
        21: "",
        22: " ".join(words(rng, 90_000, 300)),
    }
    low_quality = {30 + i: "$$$ ".join(words(rng, 80, 300)) for i in range(6)}
    injected = {
        40: clean[0],
        41: clean[1] + " and more",
        42: f"{clean[20]} {clean[21].upper()}".replace(" W1", " other", 3),
        43: f"{clean[22]} password=hunter22",
    }
    rows = [
        *texts.items(),
        *low_quality.items(),
        *injected.items(),
        (2, clean[2]),
        (None, clean[23]),
    ]
    labels = [
        (doc_id, int(doc_id not in low_quality)) for doc_id in texts | low_quality
    ]
    data_dir = write_tables(spark, tmp_path, labels=labels, benchmark=[(1, clean[21])])

    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, *rows),
        "score component_id edits secrets ids",
    )
    columns = docs_df.columns
    ids = {doc_id for doc_id, _ in rows}
    dropped = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        dropped.append(
            ids - (ids := {doc_id for doc_id, in collect_sorted(docs_df, "doc_id")})
        )
    assert dropped == [set(low_quality), {40, 41}, {42}, set(), set()]

    expected = texts | {43: f"{clean[22]} password=[SECRET]", None: clean[23]}
    decoded_df = docs_df.select(
        "doc_id", decode("ids", load_tokenizer_model(spark)), "n_chars", "lossless"
    )
    assert_same_rows(
        decoded_df.collect(),
        [
            (i, t or "", None if t is None else len(t), True)
            for i, t in expected.items()
        ],
    )


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
