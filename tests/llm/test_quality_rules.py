from __future__ import annotations

import random
import re
from collections import Counter

from shelfcast.llm import queries
from shelfcast.llm.quality_rules import (
    POLICIES,
    RULE_BITS,
    compute_ablations,
    apply_policy,
    build_quality_metrics,
    drop_rejected,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    junk,
    make_edge_case_documents,
    prose,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_base_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "#\n", "\r", "é\t"], (9, 6, 2, 1, 1), k=n % 60)
        )
        for n in range(400)
    ]
    actual = (
        build_quality_metrics(make_documents(spark, texts))
        .select(*BASE_COLUMNS)
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (n, *compute_base_metrics(text)) for n, text in enumerate(texts)
    ]


def test_edge_case_rows_are_evaluated_independently(spark):
    docs_df = make_edge_case_documents(spark)
    results = apply_policy(build_quality_metrics(docs_df)).collect()
    assert Counter(row[:6] for row in results) == Counter(
        (row[0], *compute_base_metrics(row[1])) for row in EDGE_CASE_ROWS
    )
    filtered_df = drop_rejected(docs_df)
    assert filtered_df.columns == docs_df.columns
    for rows in (filtered_df.collect(), [row for row in results if row.kept]):
        assert Counter(row.doc_id for row in rows) == Counter(
            [1, 5, 6, 6, 7, 7, None, None, 10]
        )


def test_each_quality_defect_fails_only_its_own_rule(spark):
    text_by_failed_rules = {
        (): prose(0, 100),
        ("too_few_words",): prose(1, 9),
        ("repeated_passages",): " ".join([prose(2, 12).replace("\n", " ")] * 2),
        ("many_symbols",): " | ".join(prose(3, 50).split()),
        ("stuttering",): " ".join(f"{word} {word}" for word in prose(4, 20).split()),
        ("shouting",): prose(5, 50).upper(),
        ("few_letters",): " ".join(map(str, range(1000, 1050))),
    }
    results = (
        apply_policy(
            build_quality_metrics(
                make_documents(spark, list(text_by_failed_rules.values()))
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(tuple(row.rejected_by), row.kept) for row in results] == [
        (rules, not rules) for rules in text_by_failed_rules
    ]


def test_text_exactly_at_threshold_passes(spark):
    text_at_repeat_threshold = (
        "a b c d e " + " ".join(f"word{n}" for n in range(40)) + " a b c d e"
    )
    assert (
        drop_rejected(
            make_documents(spark, [prose(0, 10), text_at_repeat_threshold])
        ).count()
        == 2
    )


def test_ablations_match_refiltering_with_each_rule_toggled(spark):
    texts = [
        make_text(n, 5 + n)
        for n in range(40)
        for make_text in (prose, junk, lambda *args: prose(*args).upper())
    ]
    metrics_df = build_quality_metrics(make_documents(spark, texts))
    metric_rows = metrics_df.collect()
    policy_masks = {policy.version: policy.mask for policy in POLICIES}
    ablations = compute_ablations(metrics_df).collect()
    assert len(ablations) == len(POLICIES) * len(RULE_BITS)
    for row in ablations:
        passing_rows = [
            doc
            for doc in metric_rows
            if not doc.failure_bits & (policy_masks[row.policy] ^ RULE_BITS[row.rule])
        ]
        assert (row.n_kept_if_switched, row.words_kept_if_switched) == (
            len(passing_rows),
            sum(doc.n_words for doc in passing_rows),
        )
    symbols_ablation = next(
        row for row in ablations if (row.policy, row.rule) == ("v2", "many_symbols")
    )
    assert (
        symbols_ablation.enforced
        and symbols_ablation.n_failed == 40
        and "shouting" in symbols_ablation.always_with
    )


def test_empty_input_returns_no_rows(spark):
    metrics_df = build_quality_metrics(make_documents(spark, []))
    assert (
        apply_policy(metrics_df).isEmpty() and compute_ablations(metrics_df).isEmpty()
    )


def test_filter_plan_splits_text_once_without_python_udf_or_shuffle(spark, corpus_dir):
    filtered_df = drop_rejected(queries.read_table(spark, corpus_dir, "documents"))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("split(") == 1


def test_query_matches_reference_sql_and_quality_labels(spark, corpus_dir, corpus_sql):
    rows = queries.rule_verdicts(spark, corpus_dir).collect()
    assert sorted(row[:7] for row in rows) == sorted(
        corpus_sql(queries.BASE_MEASUREMENTS_SQL)
    )
    labels = dict(corpus_sql("SELECT doc_id, quality FROM labels"))
    assert not any(row.kept and row.base_failed for row in rows)
    assert all(
        row.kept == bool(labels[row.doc_id])
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
