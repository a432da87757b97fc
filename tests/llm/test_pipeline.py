from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents, junk, make_edge_case_documents, prose


def spam(seed: int) -> str:
    """Generate synthetic spam that passes every quality rule, so only the classifier can reject it."""
    return " ".join(f"{word}!!" for word in prose(seed, 80).split())


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("planted")
    texts = [
        *(prose(n, 100) for n in range(30)),
        *map(spam, range(30, 50)),
        junk(50, 80),
        None,
        prose(52, 3000),
    ]
    texts += [texts[0], f"{texts[52]} postscript", f"{prose(55, 90)}\n{texts[1]}"]
    make_documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n < 30)) for n in range(0, 50, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def run_pipeline_stages(spark, docs_df, data_dir: str, output_dir) -> list[list]:
    columns, results = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(f"{output_dir}/{name}")
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
        results.append(docs_df.collect())
    return results


def test_each_stage_removes_its_injected_bad_data(
    spark, planted_dir, library, tmp_path
):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    *filter_outputs, deduped_rows, packed_rows = run_pipeline_stages(
        spark, docs_df, planted_dir, tmp_path
    )
    ids_by_stage = [
        set(range(56)),
        *({row.doc_id for row in rows} for rows in (*filter_outputs, deduped_rows)),
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{50, 51}, set(range(30, 50)), {53, 54}, set()]
    changed_rows = set(deduped_rows) - set(filter_outputs[-1])
    assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
        (55, prose(55, 90), len(prose(55, 90)))
    ]
    expected_token_counts = Counter(
        token
        for row in deduped_rows
        for token in library.encode(row.text, add_eos=True)
    )
    assert (
        Counter(token for row in packed_rows for token in row.input_ids)
        == expected_token_counts
    )
    assert sorted(corpus_pipeline.run(spark, planted_dir).collect()) == sorted(
        packed_rows
    )


def test_every_stage_handles_empty_input(spark, planted_dir, tmp_path):
    assert (
        run_pipeline_stages(spark, make_documents(spark, []), planted_dir, tmp_path)
        == [[]] * 5
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_keeps_clean_rows(
    spark, planted_dir, name, stage
):
    docs_df = make_edge_case_documents(spark)
    result_df = stage(spark, docs_df, planted_dir)
    if stage is corpus_pipeline.pack_sequences:
        result_df = result_df.selectExpr("explode(doc_ids) AS doc_id")
    else:
        assert result_df.columns == docs_df.columns
    assert {1, 5, 6, 7, 10, None} <= {row.doc_id for row in result_df.collect()}
