"""An exact Jaccard similarity self-join on the word sets of a corpus's lines, to find lines that match an earlier one.

It uses the filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With
its tokens sorted by ascending frequency, a set can only match sets that share a token of its short *prefix*,
have a similar length, and have enough tokens left after the shared one. The bitmap filter of Sandes et al.
(2017) prunes most of the remaining false positives. Every filter is a proven bound, so there are no false negatives.

Tokens are 64-bit hashes of words. Candidates are verified against the original words.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.functions.numbers import floor_divide
from blotter.llm.documents import split_lines, uniform
from blotter.llm.expressions import bind, json_literal, create_literal_row
from blotter.operators.joins import broadcast_if_small
from blotter.scratch import store, materialize_with_metrics
from blotter.session import changed_settings

# Number of hash buckets (cells) for token counts. Keeps the frequency table a fixed size for any vocabulary.
RARITY_CELLS = 2**19
# Adjacent cells are aggregated in one row, which keeps each task's aggregation hash table small and fast.
_CELLS_PER_ROW_BITS = 3
# A frequency level takes one byte, so the whole lookup table fits in the CPU cache.
_LEVELS_PER_DOUBLING, _TOP_LEVEL = 4, 127
# Entries are so small that sorting them is memory-bound. Target this many entries per partition,
# capping the partition count at this multiple of the session's shuffle partitions.
_ENTRIES_PER_PARTITION = 2**17
_MOST_PARTITIONS_FACTOR = 4
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# A set is first compared with the earliest set that shares a token. Each later round widens the range by this factor.
_ROUND_GROWTH_FACTOR = 32
# The two 64-bit words of a bitmap. A token's lowest seven bits select one of the 128 bit positions.
_BITMAPS = ("low_bits", "high_bits")
_PLACE_BITS = 7
# Word separators within a line, other than the space.
_OTHER_SEPARATORS = "\t\x0b\x0c\r"

# Takes a corpus (`text`) and the threshold. Materializes the filter inputs for each line that has a word: its `id` as
# in `explode_lines`, and its set's `size`, `low_bits`, `high_bits` and `prefix`.
Sketcher = Callable[[DataFrame, Fraction], DataFrame]


def explode_lines(corpus: DataFrame, *columns: str) -> DataFrame:
    """Return one row per line: its `text`, zero-based `number`, content hash `id`, and the given document `columns`."""
    lines_df = corpus.select(
        *columns, F.posexplode(split_lines(F.col("text"))).alias("number", "text")
    )
    return lines_df.withColumn("id", F.xxhash64("text"))


def column_sketches(corpus: DataFrame, threshold: Fraction) -> DataFrame:
    """A `Sketcher` implemented with column expressions only.

    Words are split and hashed once, then persisted for both the frequency counts and the sketches. The tokens are
    as large as the texts, so they are unpersisted to free disk space for the join.
    """
    sets = _build_token_sets(corpus).persist(StorageLevel.DISK_ONLY)
    try:
        levels_df = create_literal_row(
            corpus.sparkSession, compute_frequency_levels(_count_words_by_cell(corpus))
        )
        # A lambda cannot reference a subquery, but the optimiser inlines one from a column that is used only once.
        levels = levels_df.select(F.from_json("json", "array<tinyint>")).scalar()
        non_empty_df = sets.filter(F.size("tokens") > 0).withColumn("levels", levels)
        ranked_df = non_empty_df.select(
            "id", _ranks_and_bitmap(F.col("tokens"), F.col("levels")).alias("fields")
        )
        ranked_df = ranked_df.select("id", "fields.*")
        # Expressions inside a higher-order function are interpreted without codegen, so sort the ranks outside it.
        size = F.size("ranks")
        prefix = F.slice(F.sort_array("ranks"), 1, _prefix_length(size, threshold))
        return store(
            ranked_df.select(
                "id", size.alias("size"), *_BITMAPS, prefix.alias("prefix")
            )
        )
    finally:
        sets.unpersist(blocking=True)


def compute_frequency_levels(cells: DataFrame) -> list[int]:
    """Return a log-scaled frequency level for every `cell`, based on its word `count`."""
    cell_list = F.array_join(F.collect_list(F.col("cell").cast("string")), " ")
    by_level = cells.groupBy(
        F.least(F.floor(F.log2("count") * _LEVELS_PER_DOUBLING), F.lit(_TOP_LEVEL))
    )
    levels = [0] * RARITY_CELLS
    for level, cell_ids in by_level.agg(cell_list).collect():
        for cell in cell_ids.split():
            levels[int(cell)] = level
    return levels


def find_candidate_entries(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the prefix entries that pass all filters against another set or a duplicate of their own set.

    `sketches` come from a `Sketcher`. Exact duplicates, which share an id, are collapsed into one set first.
    A semi-join stops at an entry's first match and emits no pairs, so large near-duplicate clusters stay cheap.
    """
    sets = sketches.groupBy(*sketches.columns).count()
    exploded_df = sets.select("*", F.posexplode("prefix").alias("position", "token"))
    # Even a small column takes eight bytes in a shuffled row, so bit-pack three fields into one.
    packed_expr = "bigint(size) << 32 | bigint(size - position) << 1 | int(count > 1 and position = 0) as shape"
    entries = exploded_df.selectExpr(packed_expr, "id", *_BITMAPS, "token")
    is_candidate = _may_match(threshold) & F.expr(
        "one.id != other.id or (other.shape & 1) = 1"
    )
    with changed_settings(
        sketches.sparkSession,
        {_SHUFFLE_PARTITIONS_KEY: str(_estimate_entry_partitions(sketches, threshold))},
    ):
        return store(
            entries.alias("one").join(entries.alias("other"), is_candidate, "left_semi")
        )


def find_duplicate_ids(
    entries: DataFrame, sets: DataFrame, order: list[Column], threshold: Fraction
) -> DataFrame:
    """Return the `id`s of the `sets` (`id`, `text`) that match an earlier set in the given `order`.

    One match is enough to mark a duplicate, so sets that share a token are compared in rounds of growing size, and
    matched sets stop probing. The earliest set is tried first, as it can match all the others, and the rest follow in
    random order. In a near-duplicate cluster, a round of m candidates leaves about one in m sets unmatched, so the
    number of pairs grows linearly rather than quadratically with the cluster size.
    """
    # A single increasing number is much cheaper to shuffle and compare than the sort columns.
    ordinals_df = sets.sort(*order).select(
        "id", F.monotonically_increasing_id().alias("place")
    )
    indexed_df = entries.join(broadcast_if_small(ordinals_df, F.lit(16)), "id")
    token_stats_df = indexed_df.groupBy("token").agg(
        F.count("*").alias("count"), F.min("place").alias("earliest")
    )
    # With both sides of a join materialized, adaptive query execution can split skewed partitions.
    scheduled_df = indexed_df.join(
        broadcast_if_small(token_stats_df.filter("count > 1"), F.lit(24)), "token"
    )
    turn = F.when(F.col("place") == F.col("earliest"), 0).otherwise(
        1 + uniform(F.col("id")) * (F.col("count") - 1)
    )
    scheduled_df = scheduled_df.withColumn("turn", F.floor(turn)).drop("earliest")
    entries, metrics = materialize_with_metrics(scheduled_df, last_turn=F.max("turn"))

    duplicates_df = last_matched_df = entries.select("id").limit(0)
    unmatched_df = entries.filter("turn > 0")
    for start, end in _iter_round_ranges(metrics["last_turn"]):
        if start:
            # Tokens shared by only two sets were already handled in the first round.
            pending_df = unmatched_df.filter(F.col("count") > max(start, 2)).join(
                last_matched_df, "id", "left_anti"
            )
            unmatched_df = broadcast_if_small(pending_df, F.lit(64))
        round_df = entries.filter((F.col("turn") >= start) & (F.col("turn") < end))
        is_candidate = _may_match(threshold) & (
            F.col("other.place") < F.col("one.place")
        )
        candidates_df = unmatched_df.alias("one").join(
            round_df.alias("other"), is_candidate
        )
        pairs = candidates_df.select(
            "one.id", _set_size("one"), "other.id", _set_size("other")
        )
        pairs = store(pairs.toDF("id", "size", "partner", "partner_size").distinct())
        matched_df = store(_verified(pairs, sets, threshold).select("id"))
        duplicates_df = duplicates_df.union(matched_df)
        last_matched_df = broadcast_if_small(matched_df, F.lit(8))
    return duplicates_df


def _estimate_entry_partitions(sketches: DataFrame, threshold: Fraction) -> int:
    base_partitions = int(sketches.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))
    num_entries = (
        sketches.agg(F.sum(_prefix_length(F.col("size"), threshold))).first()[0] or 0
    )
    return min(
        max(num_entries // _ENTRIES_PER_PARTITION, base_partitions),
        base_partitions * _MOST_PARTITIONS_FACTOR,
    )


def _prefix_length(size: Column, threshold: Fraction) -> Column:
    max_distance = 1 - threshold
    return (
        floor_divide(
            size.cast("bigint") * max_distance.numerator, max_distance.denominator
        )
        + 1
    ).cast("int")


def _iter_round_ranges(last_turn: int | None) -> Iterator[tuple[int, int]]:
    start, end = 0, 1
    while last_turn is not None and start <= last_turn:
        yield start, end
        start, end = end, end * _ROUND_GROWTH_FACTOR


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `pairs` whose exact word-level Jaccard similarity meets the threshold."""
    ids_df = broadcast_if_small(
        pairs.select(F.explode(F.array("id", "partner")).alias("id")), F.lit(8)
    )
    texts_df = sets.select("id", "text").join(ids_df, "id", "left_semi")
    pairs = pairs.join(texts_df.toDF("partner", "partner_text"), "partner").join(
        texts_df, "id"
    )
    difference = F.array_remove(
        F.array_except(
            _split_words(F.col("text")), _split_words(F.col("partner_text"))
        ),
        "",
    )
    return pairs.filter(
        _meets_threshold(
            F.col("size") - F.size(difference),
            F.col("size") + F.col("partner_size"),
            threshold,
        )
    )


def _split_words(text: Column) -> Column:
    """Split a line into words. Consecutive separators yield empty strings, which are cheaper to drop later."""
    has_other_separators = reduce(or_, map(text.contains, _OTHER_SEPARATORS))
    normalized = F.when(
        has_other_separators, F.regexp_replace(text, f"[{_OTHER_SEPARATORS}]", " ")
    ).otherwise(text)
    return F.split(normalized, " ")


def _build_token_sets(corpus: DataFrame) -> DataFrame:
    """Return each line's `id` and its distinct `tokens`."""
    hashes = F.transform(_split_words(F.col("text")), lambda word: F.xxhash64(word))
    return explode_lines(corpus).select(
        "id", F.array_except(hashes, F.array(F.xxhash64(F.lit("")))).alias("tokens")
    )


def _count_words_by_cell(corpus: DataFrame) -> DataFrame:
    """Return the word `count` of each non-empty `cell`. A word is counted once per line that contains it."""
    cells = _build_token_sets(corpus).select(F.explode("tokens").alias("token"))
    cells = cells.select(_cell_index(F.col("token")).cast("int").alias("cell"))
    width = 2**_CELLS_PER_ROW_BITS
    one_hot_df = cells.selectExpr(
        f"cell >> {_CELLS_PER_ROW_BITS} as row", f"1 << (cell & {width - 1}) as mark"
    )
    counts = [
        F.sum(F.shiftright("mark", offset).bitwiseAND(1)) for offset in range(width)
    ]
    counts_df = one_hot_df.groupBy("row").agg(F.array(*counts).alias("counts"))
    exploded_df = counts_df.select(
        "row", F.posexplode("counts").alias("place", "count")
    ).filter("count > 0")
    return exploded_df.select(
        (F.col("row") * width + F.col("place")).alias("cell"), "count"
    )


def _ranks_and_bitmap(tokens: Column, levels: Column) -> Column:
    def rank_token(token: Column) -> Column:
        """Pack the frequency level above the low 32 bits, so rare tokens sort first. Collisions only add candidates."""
        # Levels are never null. Marking them non-nullable lets Spark sort primitives instead of boxed objects.
        level = F.coalesce(levels[_cell_index(token)].cast("bigint"), F.lit(0))
        return F.shiftleft(level, 32).bitwiseOR(token.bitwiseAND(2**32 - 1))

    def with_bitmap(ranks: Column) -> Column:
        return named_struct(
            ranks=ranks,
            **{name: _bitmap_word(ranks, word) for word, name in enumerate(_BITMAPS)},
        )

    # `aggregate` reads the output of another higher-order function faster than an array stored in a row.
    return bind(F.transform(tokens, rank_token), with_bitmap)


def _cell_index(token: Column) -> Column:
    return token.bitwiseAND(RARITY_CELLS - 1)


def _bitmap_word(tokens: Column, word: int) -> Column:
    """Build one bitmap word. Each token flips one bit, so Hamming distance is at most the symmetric difference size."""
    bit_masks = [1 << bit for bit in range(63)] + [-(1 << 63)]
    xor_masks = json_literal(
        [mask * (i == word) for i in range(len(_BITMAPS)) for mask in bit_masks],
        "array<bigint>",
    )

    def flip_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(xor_masks[token.bitwiseAND(2**_PLACE_BITS - 1)])

    return F.aggregate(tokens, F.lit(0).cast("bigint"), flip_bit)


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their `overlap` and the sum of their sizes."""
    required = total_size.cast("bigint") * threshold.numerator
    return (
        overlap.cast("bigint") * (threshold.numerator + threshold.denominator)
        >= required
    )


def _set_size(alias: str) -> Column:
    return F.shiftright(f"{alias}.shape", 32)


def _suffix_length(alias: str) -> Column:
    """Return the number of tokens in an entry's set at or after the entry's position."""
    return F.shiftright(F.col(f"{alias}.shape").bitwiseAND(2**32 - 1), 1)


def _may_match(threshold: Fraction) -> Column:
    """Build the join condition for entries `one` and `other`: upper bounds on set overlap, most selective first."""

    def column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"one.{name}"), F.col(f"other.{name}")

    total_size = _set_size("one") + _set_size("other")
    hamming_distance = sum(
        F.bit_count(left.bitwiseXOR(right))
        for left, right in map(column_pair, _BITMAPS)
    )
    bitmap_bound = F.shiftright(total_size - hamming_distance, 1)
    length_bound = F.least(_set_size("one"), _set_size("other"))
    position_bound = F.least(_suffix_length("one"), _suffix_length("other"))
    return (
        (F.col("one.token") == F.col("other.token"))
        & _meets_threshold(bitmap_bound, total_size, threshold)
        & _meets_threshold(length_bound, total_size, threshold)
        & _meets_threshold(position_bound, total_size, threshold)
    )
