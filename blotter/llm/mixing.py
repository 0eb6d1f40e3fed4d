"""Mix sources to target weights using Poisson sampling.

A source's sampling rate is its target output size divided by its input size. Each document is replicated
a Poisson-distributed number of times with that rate as the mean, which handles both downsampling and
upsampling and samples each document independently. The copies are then shuffled globally.
All randomness is hash-based, so reruns and task retries produce the same mixture.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.llm.documents import uniform, text_or_empty
from blotter.llm.expressions import bind, restore_columns, stash_columns
from blotter.operators.joins import join_lookup, broadcast_if_small
from blotter.scratch import materialize_with_metrics

# Maps a source's name and size in characters to its relative weight.
Weighting = Callable[[Column, Column], Column]

# Maximum number of copies of a document generated from a single range.
COPIES_PER_RANGE = 1024
# Truncate the distribution at this multiple of (standard deviation + 2) from the mean; the tails are negligible.
_POISSON_TAIL_WIDTH = 10


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting from explicit weights, which need not sum to 1. Unlisted sources get weight 0."""
    if any(not 0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    return lambda source, size: F.coalesce(
        *[
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ],
        F.lit(0.0)
    )


def tempered_weights(temperature: float) -> Weighting:
    """Return a weighting that is proportional to source size at temperature 1 and approaches uniform as it rises."""
    if temperature <= 0:
        raise ValueError("The temperature must be positive.")
    return lambda source, size: F.pow(size, 1 / temperature)


def compute_sampling_rates(
    documents: DataFrame, weighting: Weighting, epochs: float = 1.0
) -> DataFrame:
    """Return each `source` with its `size` in characters, `target_weight` and required sampling `rate`.

    The expected output size is `epochs` times the input size. Null is treated as a regular source.
    Sources with no characters get weight 0, and their share is redistributed to the others.
    """
    if epochs < 0:
        raise ValueError("The number of epochs must not be negative.")
    sizes = documents.groupBy("source").agg(
        F.sum(F.length(text_or_empty())).alias("size")
    )
    weight = F.when(
        F.col("size") > 0, weighting(F.col("source"), F.col("size"))
    ).otherwise(0.0)
    sources, totals = materialize_with_metrics(
        sizes.withColumn("weight", weight), size=F.sum("size"), weight=F.sum("weight")
    )
    target_weight = F.col("weight") / (totals["weight"] or 1.0)
    rate = (
        target_weight * (epochs * (totals["size"] or 0)) / F.greatest("size", F.lit(1))
    )
    return sources.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix(
    documents: DataFrame, weighting: Weighting, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample documents, adding a zero-based `copy` index and the `shuffle_key` that the output is sorted by.

    Sources match their target weights in expectation; see `compute_sampling_rates`. Sampling hashes the id and
    full text, so rows with null ids are sampled independently and duplicate rows identically. Null and empty texts
    add no weight but are sampled at their source's rate. Existing `copy` and `shuffle_key` columns are overwritten.
    """
    rates = compute_sampling_rates(documents, weighting, epochs).select(
        "source", "rate"
    )
    max_rate = rates.agg(F.max("rate")).first()[0] or 0
    rates = broadcast_if_small(
        rates, F.coalesce(F.octet_length("source"), F.lit(0)) + 32
    )

    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    with_rates = join_lookup(
        documents.select(
            "source", sample_hash.alias("draw"), *stash_columns(documents)
        ),
        rates,
        ["source"],
    )
    ranges = with_rates.select(
        "*",
        F.inline(
            bind(poisson_quantile(uniform(F.col("draw")), F.col("rate")), _copy_ranges)
        ),
    )
    if max_rate > COPIES_PER_RANGE:
        # A few documents dominate the output, so spread their ranges across tasks to avoid skew.
        ranges = ranges.repartition(
            documents.sparkSession.sparkContext.defaultParallelism, "draw", "first"
        )
    replicated = ranges.select(
        "*", F.explode(F.sequence("first", "last")).alias("copy")
    )
    columns = restore_columns(
        documents, copy=F.col("copy"), shuffle_key=F.xxhash64("draw", "copy")
    )
    return replicated.select(columns).orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`.

    Probability masses are computed relative to the lower truncation bound and then normalised, because
    exp(-mean) underflows to zero for large means.
    """
    half_width = _POISSON_TAIL_WIDTH * (F.sqrt(mean) + 2)
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))

    def accumulate_mass(limit: Column) -> Column:
        """Sum the mass over the truncated support and count the values with cumulative mass at most `limit`."""
        return F.aggregate(
            F.sequence(min_count, F.ceil(mean + half_width)),
            named_struct(mass=F.lit(1.0), total=F.lit(0.0), below=F.lit(0)),
            lambda acc, count: named_struct(
                mass=acc.mass * mean / (count + 1),
                total=acc.total + acc.mass,
                below=acc.below + (acc.total + acc.mass <= limit).cast("int"),
            ),
        )

    return min_count + bind(
        probability * accumulate_mass(F.lit(0.0)).total,
        lambda limit: accumulate_mass(limit).below,
    )


def _copy_ranges(copies: Column) -> Column:
    """Split the indices 0 to `copies` - 1 into inclusive (`first`, `last`) ranges."""
    starts = F.when(
        copies > 0, F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_RANGE))
    )
    return F.transform(
        starts,
        lambda start: named_struct(
            first=start, last=F.least(start + COPIES_PER_RANGE, copies) - 1
        ),
    )
