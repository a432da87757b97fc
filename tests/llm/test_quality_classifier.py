from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.quality_classifier import (
    MAX_STRENGTH,
    classify_quality,
    drop_low_quality,
    estimate_shrinkage,
    parse_host_and_path,
    apply_site_priors,
)
from shelfcast.llm.sampling import sample_keys
from shelfcast.llm.text_classifier import fit_classifier
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    junk,
    make_edge_case_documents,
    prose,
)

SCORES_SCHEMA = "document long, host string, path string, log_odds double"
PATH_STATS_SCHEMA = "host string, path string, n long, good double, squares double"
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = make_documents(
        spark, [(junk if n % 2 else prose)(n, 10 + 3 * n) for n in range(200)]
    )
    labels = [
        *((n, 1 - n % 2) for n in range(200)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    return fit_classifier(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_estimate_shrinkage_recovers_known_prior_strengths(spark):
    rng, path_stats = random.Random(0), []
    for host in range(600):
        host_rate = rng.betavariate(0.6 * 10, 0.4 * 10)
        for path in range(rng.randint(1, 8)):
            path_rate, n_docs = rng.betavariate(
                host_rate * 30, (1 - host_rate) * 30
            ), rng.randint(1, 150)
            n_good = float(sum(rng.random() < path_rate for _ in range(n_docs)))
            path_stats.append((str(host), str(path), n_docs, n_good, n_good))
    prior = estimate_shrinkage(
        spark.createDataFrame(path_stats, PATH_STATS_SCHEMA), 0.5
    )
    assert (
        prior.corpus_rate,
        prior.host_strength,
        prior.path_strength,
    ) == pytest.approx((0.6, 10, 30), rel=0.2)


def test_identical_site_rates_get_maximum_shrinkage(spark):
    path_stats = [(host, path, 100, 80.0, 80.0) for host in "abc" for path in "xy"]
    prior = estimate_shrinkage(
        spark.createDataFrame(path_stats, PATH_STATS_SCHEMA), 0.8
    )
    assert prior.host_strength == prior.path_strength == MAX_STRENGTH


def test_site_prior_decides_borderline_scores_but_not_confident_scores(spark):
    rates = {
        ("good", "a"): 0.9,
        ("good", "b"): 0.9,
        ("good", "forum"): 0.2,
        ("bad", "a"): 0.1,
        ("bad", "b"): 0.1,
    }
    rates |= {(f"fine{n}", path): 0.8 for n in range(3) for path in "ab"}
    rows = [
        (None, *site, 5.0 if n < 100 * rate else -5.0)
        for site, rate in rates.items()
        for n in range(100)
    ]
    cases = [
        ("good", "a", 0.0),
        ("good", "forum", 0.0),
        ("bad", "new", 0.0),
        ("bad", "a", 6.0),
        ("new", "a", -9.0),
    ]
    scores_df = spark.createDataFrame(
        [*rows, *((n, *case) for n, case in enumerate(cases)), (5, None, "a", None)],
        SCORES_SCHEMA,
    )
    predictions = (
        apply_site_priors(scores_df, 0.5)
        .dropna(subset="document")
        .orderBy("document")
        .collect()
    )
    assert [row.kept for row in predictions] == [True, False, False, True, False, True]
    sparse_host_row = predictions[4]
    corpus_rate = predictions[5].quality
    assert (
        predictions[3].host_quality
        < 0.3
        < sparse_host_row.host_quality
        < corpus_rate
        == pytest.approx(7 / 11, abs=0.01)
    )


def test_site_priors_reduce_weak_classifier_errors(spark):
    rng, rows, labels = random.Random(1), [], []
    for host in range(150):
        rate = rng.betavariate(0.7, 0.7)
        for _ in range(rng.randint(1, 60)):
            labels.append(rng.random() < rate)
            rows.append(
                (
                    len(rows),
                    str(host),
                    rng.choice("ab"),
                    rng.gauss(1 if labels[-1] else -1, 2**0.5),
                )
            )
    predictions = apply_site_priors(
        spark.createDataFrame(rows, SCORES_SCHEMA), 0.5
    ).collect()
    baseline_errors = sum(
        (row.text_quality >= 0.5) != labels[row.document] for row in predictions
    )
    assert (
        sum(row.kept != labels[row.document] for row in predictions)
        < 0.85 * baseline_errors
    )


def test_classifies_every_edge_case_row_and_filter_matches_predictions(
    spark, classifier
):
    docs_df = make_edge_case_documents(spark)
    docs_df = docs_df.unionByName(
        make_documents(spark, [(1, junk(0, 50)), (None, junk(1, 50))]),
        allowMissingColumns=True,
    )
    predictions = classify_quality(
        docs_df, classifier, *queries.document_site()
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        [1, None, *(row[0] for row in EDGE_CASE_ROWS)]
    )
    assert (
        all(0 <= row.quality <= 1 for row in predictions)
        and len({row for row in predictions if row.doc_id == 6}) == 1
    )
    filtered_df = drop_low_quality(docs_df, classifier, *queries.document_site())
    id_counts = Counter(row.doc_id for row in filtered_df.collect())
    assert filtered_df.columns == docs_df.columns and id_counts == Counter(
        row.doc_id for row in predictions if row.kept
    )
    assert [id_counts[doc_id] for doc_id in (1, 5, 6, None)] == [1, 1, 2, 2]


def test_empty_labels_keep_all_rows_and_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [prose(0, 30), junk(1, 30)])
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    untrained_model = fit_classifier(docs_df, empty_labels_df)
    assert (
        drop_low_quality(docs_df, untrained_model, *queries.document_site()).count()
        == 2
    )
    assert (
        classify_quality(
            docs_df.limit(0), untrained_model, *queries.document_site()
        ).collect()
        == []
    )


def test_sample_keys_is_bounded_and_deterministic(spark):
    single_partition, multi_partition = (
        sample_keys(spark.range(5000, numPartitions=n), "id", 100).collect()
        for n in (1, 7)
    )
    assert len(single_partition) == 100 and single_partition == multi_partition


def test_parses_host_and_path_from_url(spark):
    urls_df = spark.createDataFrame(
        ["https://WWW.Example.org/en/1?x=/y/", "http://example.org/a", "no url"],
        "string",
    )
    assert urls_df.select(*parse_host_and_path("value")).collect() == [
        ("example.org", "en"),
        ("example.org", ""),
        (None, None),
    ]


def test_classifies_held_out_documents_accurately(spark, corpus_dir, corpus_sql):
    docs_df, labels_df = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = fit_classifier(docs_df, labels_df.filter(F.col("doc_id") % 2 == 0))
    held_out = corpus_sql("SELECT doc_id, quality = 1 FROM labels WHERE doc_id % 2 = 1")
    split_predictions_df = classify_quality(docs_df, model, *queries.document_site())
    for predictions_df in (
        split_predictions_df,
        queries.document_quality(spark, corpus_dir),
    ):
        prediction_by_id = dict(predictions_df.select("doc_id", "kept").collect())
        assert len(prediction_by_id) == docs_df.count()
        assert sum(
            prediction_by_id[doc_id] == is_good for doc_id, is_good in held_out
        ) >= 0.98 * len(held_out)
