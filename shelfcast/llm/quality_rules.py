"""Rule-based quality filtering backed by a metrics table, using only built-in Spark SQL functions.

Scanning the text is the expensive part of filtering, while the set of enforced rules changes often. So every
rule is evaluated once, and the metrics table stores each document's metrics and a bitmask of its failed rules.
A policy is a versioned mask over those bits. Applying a policy, comparing versions and measuring each rule's
impact are bitwise operations on the metrics table and do not read the text.

Null text is treated as empty, and empty text fails ``too_few_words``. Texts are never truncated. Rows are
evaluated independently and on their text alone, so duplicate rows and null ids need no special handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    unique_column_name,
    split_words,
)
from shelfcast.operators.relational import alias_columns, with_columns_no_inline

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?"'”»。！？]\s*\z"""
BULLET_PATTERN = r"\A\s*[-*•·‣◦]"
ELLIPSIS_END_PATTERN = r"(\.\.\.|…)\s*\z"

# Each rule's failure condition, given a document's metrics. A rule's position here is its bit in persisted
# metrics tables, so append new rules at the end, and add a new rule instead of changing a threshold.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 10,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 25 * m.n_words,
    "stuttering": lambda m: 100 * m.n_stutters > 25 * m.n_words,
    "shouting": lambda m: 100 * m.n_capitals > 60 * m.n_letters,
    "few_letters": lambda m: 100 * m.n_letters < 40 * m.word_chars,
    "mostly_repeated_lines": lambda m: 100 * m.n_dup_lines > 60 * m.n_lines,
    "some_repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
    "unfinished_lines": lambda m: 100 * m.n_finished_lines < 12 * m.n_lines,
    "bullet_lines": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "ellipsis_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "too_many_words": lambda m: m.n_words > 100_000,
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of enforced rules, stored as a bitmask. Failing any of them rejects a document."""

    version: str
    mask: int = 0

    def extended(self, version: str, *rules: str) -> QualityPolicy:
        """Return a new policy version that also enforces the given rules."""
        return QualityPolicy(
            version, reduce(int.__or__, (RULE_BITS[rule] for rule in rules), self.mask)
        )

    def violations(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask)

    def keeps(self, failure_bits: Column) -> Column:
        return self.violations(failure_bits) == 0


BASE_POLICY = QualityPolicy("v0").extended("v1", "too_few_words", "repeated_passages")
STANDARD_POLICY = BASE_POLICY.extended(
    "v2",
    "many_symbols",
    "stuttering",
    "shouting",
    "few_letters",
    "mostly_repeated_lines",
)
STRICT_POLICY = STANDARD_POLICY.extended("v3", *RULES)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given start positions, which must be in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)


def _repeated_window_starts(ranked: Column) -> Column:
    """Return the start positions of duplicate windows, given windows sorted by text."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return (window.text == F.get(ranked, i + 1).text) | (
            window.text == F.get(ranked, i - 1).text
        )

    return F.sort_array(F.filter(ranked, is_duplicate).start)


def _count_repeated_words(words: Column) -> Column:
    def count_from_windows(windows: Column) -> Column:
        ranked = F.sort_array(
            F.transform(
                windows, lambda text, i: F.struct(*alias_columns(text=text, start=i))
            )
        )
        # Fast path: most texts have no duplicate windows, and a hash-based distinct check is cheaper than the sort.
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            let(let(ranked, _repeated_window_starts), _count_covered_words)
        )

    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(windows, count_from_windows)
    ).otherwise(0)


def _build_metrics_struct(words: Column, lines: Column, joined_words: Column) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(joined_words),
        "n_symbols": F.regexp_count(joined_words, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_letters": F.length(joined_words)
        - F.length(F.regexp_replace(joined_words, r"[\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count(joined_words, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_finished_lines": count_matching_lines(SENTENCE_END_PATTERN),
        "n_bullet_lines": count_matching_lines(BULLET_PATTERN),
        "n_ellipsis_lines": count_matching_lines(ELLIPSIS_END_PATTERN),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the counts used by the quality rules. Lines that contain no words are ignored.

    ``n_repeat_words`` counts words in any five-word window that occurs more than once, ``n_dup_lines`` counts
    lines that duplicate an earlier line, and ``n_stutters`` counts words equal to the preceding word.
    """
    non_null_text = text_or_empty(text)
    lines_with_words = F.filter(
        F.split(non_null_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(parts: Column) -> Column:
        return let(
            F.array_join(parts.words, ""),
            lambda joined_words: _build_metrics_struct(
                parts.words, parts.lines, joined_words
            ),
        )

    return let(
        F.struct(
            *alias_columns(words=split_words(non_null_text), lines=lines_with_words)
        ),
        build_metrics,
    )


def failure_bits(metrics: Column) -> Column:
    """Evaluate every rule against a metrics struct and return the bitmask of failed rules."""
    bits = (
        F.when(predicate(metrics), RULE_BITS[name]).otherwise(0).cast("long")
        for name, predicate in RULES.items()
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def decode_rule_bits(bits: Column) -> Column:
    """Return the names of the rules whose bits are set."""
    return F.array_compact(
        F.array(
            *(
                F.when(bits.bitwiseAND(bit) != 0, name)
                for name, bit in RULE_BITS.items()
            )
        )
    )


def build_quality_metrics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per document with its id, metrics and ``failure_bits``. Persist the result before querying it."""
    metrics_df = with_columns_no_inline(
        docs.select(id_col, text_col), measurements=compute_text_metrics(text_col)
    )
    return metrics_df.select(
        id_col,
        "measurements.*",
        failure_bits(F.col("measurements")).alias("failure_bits"),
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version applied, and the violated rules as ``rejected_by``."""
    bits = F.col("failure_bits")
    rejected_by = decode_rule_bits(policy.violations(bits))
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy": F.lit(policy.version),
            "rejected_by": rejected_by,
        }
    )


def drop_rejected(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the documents that pass the policy. Metrics are computed on each row, so no text is shuffled."""
    metrics_col = unique_column_name(docs, "measurements")
    docs_with_metrics = with_columns_no_inline(
        docs, **{metrics_col: compute_text_metrics(text_col)}
    )
    return docs_with_metrics.filter(
        policy.keeps(failure_bits(F.col(metrics_col)))
    ).drop(metrics_col)


def compute_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Return one row per policy and rule with the effect of toggling only that rule. Empty input yields no rows.

    ``n_kept_if_switched`` and ``words_kept_if_switched`` are computed with the rule disabled if it is ``enforced``,
    and enabled otherwise. ``always_with`` lists the other rules that all of its ``n_failed`` documents also fail,
    which therefore make it redundant. ``sometimes_with`` lists those that at least one of them fails.
    """
    counts_by_bitmask = metrics_df.groupBy("failure_bits").agg(
        *alias_columns(n_docs=F.count("*"), n_words=F.sum("n_words"))
    )
    policy_rule_pairs = [
        F.struct(
            *alias_columns(
                policy=F.lit(policy.version),
                mask=F.lit(policy.mask),
                rule=F.lit(rule),
                bit=F.lit(bit),
            )
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    bits = F.col("failure_bits")
    mask = F.col("mask")
    bit = F.col("bit")
    fails_rule = bits.bitwiseAND(bit) != 0
    is_kept = bits.bitwiseAND(mask) == 0
    is_kept_if_switched = bits.bitwiseAND(mask.bitwiseXOR(bit)) == 0
    other_failures = F.when(fails_rule, bits.bitwiseXOR(bit))

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    agg_exprs = alias_columns(
        n_docs=F.sum("n_docs"),
        n_failed=sum_if("n_docs", fails_rule),
        n_kept=sum_if("n_docs", is_kept),
        n_kept_if_switched=sum_if("n_docs", is_kept_if_switched),
        words_kept=sum_if("n_words", is_kept),
        words_kept_if_switched=sum_if("n_words", is_kept_if_switched),
        always_with=decode_rule_bits(F.bit_and(other_failures)),
        sometimes_with=decode_rule_bits(F.bit_or(other_failures)),
    )
    exploded_df = counts_by_bitmask.select("*", F.inline(F.array(*policy_rule_pairs)))
    return exploded_df.groupBy(
        "policy", "rule", (mask.bitwiseAND(bit) != 0).alias("enforced")
    ).agg(*agg_exprs)
