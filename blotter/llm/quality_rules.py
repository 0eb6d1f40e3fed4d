"""Learn interpretable quality rules as a decision list, using sequential covering.

Following Cohen, "Fast Effective Rule Induction" (1995), each rule is grown one condition at a time on two
thirds of the labelled documents and pruned on the remaining third. The documents it covers are removed,
and the next rule is learned from the rest. Every step is a Spark aggregation over all labelled rows, and
the result is a single CASE expression.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.llm.documents import text_or_empty
from blotter.llm.expressions import json_literal, with_struct_fields
from blotter.llm.text_statistics import FEATURES, compute_text_statistics
from blotter.operators.joins import join_lookup
from blotter.scratch import store

# Base filter, applied regardless of learned rules: minimum word count and maximum percentage in repeated windows.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_PRUNING_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        return (
            F.col(self.feature) > self.threshold
            if self.above
            else F.col(self.feature) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. Documents that match no rule are kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return the first rule that matches a document's text statistics as a string, or null if none matches."""
        case = F.when(F.lit(False), "")
        for rule in self.rules:
            case = case.when(_matches_rule(rule), " AND ".join(map(str, rule)))
        return case


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add or overwrite the `compute_text_statistics` columns for each full text. Null text is treated as empty."""
    return with_struct_fields(documents, compute_text_statistics(text_or_empty()))


def apply_rules(document_stats: DataFrame, rules: DecisionList) -> DataFrame:
    """Add or overwrite `base_failed`, `kept` and `rejected_by` (the first learned rule that matches the row).

    Rows are evaluated independently, so null ids and duplicates pass through. Null and empty texts fail the base filter.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    matched_rule = rules.first_match()
    return document_stats.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & matched_rule.isNull(),
            "rejected_by": matched_rule,
        }
    )


def learn_rules(
    document_stats: DataFrame,
    labels: DataFrame,
    bins: int = 128,
    min_net_coverage: int = 2,
) -> DecisionList:
    """Learn a decision list that rejects documents with `quality` 0 in `labels`, joined on `doc_id`.

    Candidate thresholds lie between each feature's `bins` quantile bins. Learning stops when the best rule no longer
    rejects `min_net_coverage` more bad documents than good ones, or fails on the pruning set. Labels with a null id
    or value are ignored, and ids with conflicting labels count as bad. Without bad examples the list is empty.
    """
    labels_by_id = labels.filter("doc_id is not null and quality is not null").groupBy(
        "doc_id"
    )
    labelled = join_lookup(
        document_stats.select("doc_id", *FEATURES),
        labels_by_id.agg(F.expr("min(quality) = 0 as bad")),
        ["doc_id"],
    )
    remaining = store(
        labelled.withColumn(
            "prunes", F.pmod(F.xxhash64("doc_id"), F.lit(_PRUNING_FOLDS)) == 0
        )
    )
    quantiles = remaining.approxQuantile(
        list(FEATURES), [step / bins for step in range(1, bins)], 0.1 / bins
    )
    remaining = store(
        remaining.withColumn(
            "cells", _cells([sorted(set(edges)) for edges in quantiles])
        )
    )

    rules = []
    while unpruned_rule := _grow_rule(remaining.filter(~F.col("prunes"))):
        if not (rule := _prune_rule(unpruned_rule, remaining, min_net_coverage)):
            break
        rules.append(rule)
        remaining = remaining.filter(~_matches_rule(rule))
    return DecisionList(tuple(rules))


def _matches_rule(rule: Sequence[Condition]) -> Column:
    return reduce(operator.and_, [condition.holds() for condition in rule], F.lit(True))


def _cells(bin_edges: list[list[float]]) -> Column:
    """Bin a row's features into an array of (`feature`, `value`, `bin`) structs."""

    def bin_feature(feature: str, feature_edges: list[float]) -> Column:
        edges_below = F.filter(
            json_literal(feature_edges, "array<double>"),
            lambda edge: edge < F.col(feature),
        )
        return named_struct(
            feature=F.lit(feature), value=F.col(feature), bin=F.size(edges_below)
        )

    return F.array(*map(bin_feature, FEATURES, bin_edges))


def _grow_rule(examples: DataFrame) -> Rule:
    """Greedily add conditions by information gain until the rule covers no good rows or no split has positive gain."""
    rule: Rule = ()
    while True:
        binned_features = examples.filter(_matches_rule(rule)).select(
            "bad", F.inline("cells")
        )
        histogram = binned_features.groupBy("feature", "bin").agg(
            F.count_if("bad").alias("bad"),
            F.count_if(~F.col("bad")).alias("good"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
        bins = sorted(histogram.collect())
        splits = [
            split
            for feature in FEATURES
            for split in _score_splits([row for row in bins if row.feature == feature])
        ]
        gain, num_good, condition = max(
            splits, key=lambda split: split[0], default=(0, 0, None)
        )
        if gain <= 0:
            return rule
        rule += (condition,)
        if not num_good:
            return rule


def _score_splits(histogram: list) -> list[tuple[float, int, Condition]]:
    """Return (gain, good rows covered, condition) for each candidate split between adjacent bins of one feature."""
    total_bad = sum(row.bad for row in histogram)
    total_good = sum(row.good for row in histogram)
    splits, bad_below, good_below = [], 0, 0
    for lower, upper in zip(histogram, histogram[1:]):
        bad_below = bad_below + lower.bad
        good_below = good_below + lower.good
        for above, num_bad, num_good in (
            (False, bad_below, good_below),
            (True, total_bad - bad_below, total_good - good_below),
        ):
            threshold = (lower.most + upper.least) / 2
            if num_bad and threshold < upper.least:
                gain = num_bad * math.log2(
                    num_bad
                    * (total_bad + total_good)
                    / ((num_bad + num_good) * total_bad)
                )
                splits.append(
                    (gain, num_good, Condition(lower.feature, above, threshold))
                )
    return splits


def _prune_rule(rule: Rule, examples: DataFrame, min_net_coverage: int) -> Rule:
    """Return the prefix of `rule` that scores best on the pruning set, or an empty rule if it scores too low.

    The score is net coverage: bad rows covered minus good rows covered. Ties on the pruning set
    are broken by the score on all rows, then by the shorter prefix.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    row_score = F.when(F.col("bad"), 1).otherwise(-1)

    def net_coverage(covered: Column) -> Column:
        return F.sum(F.when(covered, row_score).otherwise(0))

    scores = [
        F.array(
            net_coverage(_matches_rule(prefix) & F.col("prunes")),
            net_coverage(_matches_rule(prefix)),
        )
        for prefix in prefixes
    ]
    (pruning_score, total_score), best_prefix = max(
        zip(examples.agg(*scores).first(), prefixes), key=lambda pair: pair[0]
    )
    return (
        best_prefix
        if pruning_score >= 0 and total_score >= max(min_net_coverage, 1)
        else ()
    )
