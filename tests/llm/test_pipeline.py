"""Test the corpus pipeline with known bad documents. The spam text and benchmark item are synthetic."""

import pytest

import corpus_pipeline
from carestrata.llm.columns import BATCH_BYTES_SETTING
from carestrata.workspace import materialize
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, table

ITEM = generate_text(-1, 30)
JUNK = "BUY!!! NOW$$$ " * 40
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60 + 3 * doc_id, lang), lang)
    for doc_id, lang in enumerate(["north", "south"] * 30, 2)
]
BAD_DOCS_BY_STAGE = {
    "quality": [
        (doc_id, JUNK + generate_text(doc_id, 3), "north") for doc_id in range(100, 115)
    ],
    "language": [
        (
            200,
            generate_text(1, 90).translate(
                str.maketrans("karimotulesv", "wyhjcbdgpxwn")
            ),
            None,
        )
    ],
    "near_duplicates": [
        (300, CLEAN_DOCS[0][1], "north"),
        (301, CLEAN_DOCS[1][1] + " zel", "south"),
    ],
    "decontamination": [
        (400, f"{generate_text(400, 50)} {ITEM} {generate_text(401, 50)}", "north")
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN_DOCS[:40]] + [
        (doc_id, 0) for doc_id in range(100, 110)
    ]
    documents(spark, sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(0, ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def ids_of(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_drops_expected_documents_and_clean_documents_are_packed(
    spark, folder, monkeypatch
):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]

    def materialize_and_capture(df, label):
        results.append(materialize(df, label))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    spark.conf.unset(BATCH_BYTES_SETTING)
    pieces = corpus_pipeline.run(spark, folder)
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
    for (name, _), input_df, output_df in zip(
        corpus_pipeline.STAGES[:-1], results, results[1:]
    ):
        assert output_df.dtypes == input_df.dtypes
        assert ids_of(input_df) - ids_of(output_df) == {
            row[0] for row in BAD_DOCS_BY_STAGE[name]
        }, name
    assert ids_of(pieces) == {row[0] for row in CLEAN_DOCS}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, folder, name, stage):
    text = CLEAN_DOCS[0][1]
    long_text = generate_text(0, 100_000)
    docs = documents(
        spark,
        [
            (900, None),
            (901, ""),
            *[(902, text, "north")] * 2,
            (None, text),
            (903, long_text),
        ],
    )
    output_df = stage(spark, docs, folder)
    expected_ids = [902, 902, None, 903] + ([] if name == "language" else [900, 901])
    per_doc_df = output_df.filter("start = 0") if name == "packing" else output_df
    assert_same_rows(
        per_doc_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_language_filter_keeps_all_documents_when_corpus_has_no_labels(spark, folder):
    docs = documents(spark, [row[:2] for row in CLEAN_DOCS])
    assert corpus_pipeline.filter_by_language(spark, docs, folder).count() == len(
        CLEAN_DOCS
    )
