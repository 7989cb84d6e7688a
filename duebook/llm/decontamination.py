"""Detect benchmark contamination in documents using only built-in Spark functions.

A *window* is a span of consecutive words with the same length as a benchmark item, truncated at
the end of the text. It matches the item if their weighted shingle sets meet the similarity
threshold and, when a Hamming radius is set, their SimHash fingerprints are within that radius.
The search finds exactly these windows:

1. A single scan sums the weights of benchmark shingles in each text segment. Windows with too
   little weight to pass step 4 for any item are pruned before fingerprinting.
2. Prefix sums of the word hash bits give each remaining window's fingerprint in constant time.
3. An item's *probes* are its rarest shingles, chosen so that the rest cannot reach the threshold
   alone (prefix filtering). An equi-join on the probes therefore finds every item a window can
   match. With a radius, fingerprint blocks are the join key instead: two fingerprints within the
   radius differ by at most ``radius // blocks`` bits in at least one block.
4. Candidates are verified with exact weighted Jaccard similarity. Shingles shared by many items,
   such as question boilerplate, get lower weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_union,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    lower,
    map_from_arrays,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from duebook.functions.numbers import zero_if_null
from duebook.llm.corpus import row_key
from duebook.plans.sizing import repartition_for_fanout
from duebook.plans.workspace import materialize, materialize_as_parquet

# Weights range from 1 to this value and are packed into the low byte of the shingle hash.
MAX_SHINGLE_WEIGHT = 255
# Word sequences of this length rarely match by chance.
MIN_DISTINCTIVE_WORDS = 13
SEGMENT_WORDS = 128
WORDS_PER_TASK = 500_000
# Benchmark tables with more values than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_VALUES = 4_000_000


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a window to a benchmark item. ``blocks`` only affects performance.

    Shingle similarity does not bound fingerprint distance, so any ``radius`` can reject windows
    that meet ``min_similarity``. No radius is set by default.

    If ``passage_words`` is set, each item's word n-grams of that length and lines of at least that
    length are also searched for. Shingle weights are still computed from full items only.
    """

    shingle_words: int = 5
    min_similarity: float = 0.5
    radius: int | None = None
    blocks: int = 5
    passage_words: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1 or not 2 <= self.blocks <= 64:
            raise ValueError(
                "The similarity must lie in (0, 1], and the blocks number 2 to 64"
            )
        if self.passage_words is not None and self.passage_words < self.shingle_words:
            raise ValueError("A passage must be at least as long as a shingle")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, and the ``similarity``, ``hamming`` distance, zero-based
    ``start_word`` and ``n_words`` of the most similar window. Ties go to the earliest window. Words
    are lowercased alphanumeric sequences, and texts are searched in full regardless of length.
    If only passages of an item match, the most similar is reported, with ties going to the longest.

    Null texts and texts shorter than one shingle never match, in either input. Duplicate rows and
    ids count once, and null ids are preserved. Other columns are ignored. The result is empty if
    either input is empty.
    """
    longest_passage_first = when(col("passage"), -col("n_words"))
    sort_key = struct(
        "passage",
        -col("similarity"),
        longest_passage_first,
        "start_word",
        "hamming",
        "n_words",
    )
    match = struct("similarity", "hamming", "start_word", "n_words")
    return (
        _find_matches(documents, benchmark, rule)
        .groupBy(col("row.id").alias("doc_id"), "item_id")
        .agg(min_by(match, sort_key).alias("match"))
        .select("doc_id", "item_id", "match.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows whose text has no ``find_contamination`` match, preserving all columns."""
    contaminated = materialize_as_parquet(
        _find_matches(documents, benchmark, rule).select("row").distinct(),
        "contaminated",
    )
    return documents.join(contaminated, row_key() == contaminated["row"], "left_anti")


def with_long_lines(
    benchmark: DataFrame, min_words: int = MIN_DISTINCTIVE_WORDS
) -> DataFrame:
    """Return each full item, plus its lines of at least ``min_words`` as rows with the same id.

    Searching for these also detects a question without its answers, or the remainder of a widely
    copied item after line deduplication. A null text yields one row. Other columns are dropped.
    """
    long_lines = F.filter(
        split("text", "\n"), lambda line: F.size(_words(line)) >= min_words
    )
    texts = array_union(array("text"), long_lines)
    return benchmark.select("item_id", explode_outer(texts).alias("text"))


def _build_search_texts(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the distinct ``words`` arrays to search for per id, flagging excerpts as ``passage``."""
    columns = "item_id", _words("text").alias("words")
    texts = benchmark.select(*columns, lit(False).alias("passage"))
    if passage_size := rule.passage_words:
        ngrams = (
            texts.filter(F.size("words") > passage_size)
            .withColumn(
                "first", explode(sequence(lit(1), F.size("words") - passage_size + 1))
            )
            .select("item_id", F.slice("words", col("first"), passage_size))
        )
        passages = (
            with_long_lines(benchmark, passage_size).select(*columns).union(ngrams)
        )
        texts = texts.union(passages.withColumn("passage", lit(True)))
    return texts.groupBy("item_id", "words").agg(F.min("passage").alias("passage"))


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    items = _BenchmarkIndex(benchmark, rule)
    find_candidates = (
        _find_candidates_by_probe
        if rule.radius is None
        else _find_candidates_within_radius
    )
    candidates = find_candidates(
        _find_candidate_segments(documents, items), items
    ).select(
        "row",
        "item",
        "hamming",
        "n_words",
        (col("origin") + col("start")).cast("long").alias("start_word"),
        F.slice("tokens", col("start") + 1, col("n_shingles")).alias("found"),
    )
    intersection_weight = _total_weight(array_intersect("found", "wanted"))
    similarity = intersection_weight / _total_weight(array_union("found", "wanted"))
    return (
        candidates.join(items.shingle_sets, "item")
        .withColumn("similarity", similarity)
        .filter(col("similarity") >= rule.min_similarity)
    )


@dataclass(frozen=True)
class _SimHashCounters:
    """The 64 SimHash counters, packed into ``width`` longs as lanes of ``width`` bits."""

    width: int

    @property
    def names(self) -> list[str]:
        return [f"bits{shift}" for shift in range(self.width)]

    @property
    def _ones(self) -> int:
        return sum(1 << lane for lane in range(0, 64, self.width))

    def of(self, word_hash: str) -> dict[str, Column]:
        """Return one word's contribution to each packed long."""
        return {
            name: shiftrightunsigned(word_hash, shift).bitwiseAND(self._ones)
            for shift, name in enumerate(self.names)
        }

    def fingerprint(self, sums: list[Column], word_count: Column) -> Column:
        """Return the bits set in more than half of the word hashes, using each lane's carry bit."""
        carry_bit = self.width - 2
        bias = (
            (1 << carry_bit) - 1 - shiftright(word_count, 1).cast("long")
        ) * self._ones
        majority_bits = (
            shiftleft(
                shiftrightunsigned(total + bias, carry_bit).bitwiseAND(self._ones),
                shift,
            )
            for shift, total in enumerate(sums)
        )
        return reduce(lambda left, right: left.bitwiseOR(right), majority_bits)


class _BenchmarkIndex:
    """Benchmark item sizes, shingle weights, shingle sets and a probe or fingerprint block index."""

    def __init__(self, benchmark: DataFrame, rule: MatchRule) -> None:
        self.rule = rule
        items = _build_search_texts(benchmark, rule)
        items = items.withColumns(
            {"item": xxhash64("item_id", "words"), "size": F.size("words")}
        )
        items = materialize(items.filter(col("size") >= rule.shingle_words))
        is_full_item = ~col("passage")
        stats = items.agg(
            F.count("*"), count_if(is_full_item), F.sum("size"), F.max("size")
        )
        item_count, full_item_count, total_words, max_words = (
            value or 0 for value in stats.first()
        )
        self.stride = max(SEGMENT_WORDS, max_words)
        self.segment_words = self.stride + max_words
        self.counters = _SimHashCounters(16 if self.segment_words < 2**14 else 32)

        # The session's shuffle partitions are sized for the corpus, which is far larger than any benchmark.
        num_partitions = 1 + total_words // WORDS_PER_TASK
        words = _explode_words(items.coalesce(num_partitions), rule)
        shingles = words.filter(col("place") <= col("size") - rule.shingle_words)
        idf = log1p(full_item_count / count_distinct("item")) / log1p(
            lit(max(full_item_count, 1))
        )
        weights = shingles.filter(is_full_item).groupBy("shingle")
        weights = weights.agg(ceil(MAX_SHINGLE_WEIGHT * idf).alias("weight"))
        self.weights = _broadcast_if_small(
            materialize(weights.coalesce(num_partitions)), total_words
        )

        shingle_sets = shingles.join(self.weights, "shingle").groupBy(
            "item", "item_id", "passage", "size"
        )
        shingle_sets = shingle_sets.agg(
            collect_set(_weighted_shingle()).alias("wanted")
        )
        shingle_sets = materialize(shingle_sets.coalesce(num_partitions))
        self.shingle_sets = _broadcast_if_small(shingle_sets.drop("size"), total_words)
        # Safe to collect: items totalling n words have fewer than sqrt(2n) distinct sizes.
        min_weights = (
            shingle_sets.groupBy("size")
            .agg(F.min(_total_weight(col("wanted"))))
            .collect()
        )
        self.needed = {
            size: int(rule.min_similarity * weight)
            for size, weight in sorted(min_weights)
        }

        sums = [F.sum(bits) for bits in self.counters.of("word_hash").values()]
        fingerprints = words.groupBy("item", "size").agg(
            self.counters.fingerprint(sums, col("size")).alias("item_print")
        )
        if rule.radius is None:
            probes = _build_probe_index(
                shingle_sets.join(fingerprints, ["item", "size"]), rule
            )
            self.index = _broadcast_if_small(
                materialize(probes.coalesce(num_partitions)), 2 * total_words
            )
        else:
            self.index = _build_block_index(fingerprints, item_count, rule)


def _build_probe_index(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Build an inverted index from each probe shingle (``token``) to its items (``holders``)."""
    weight = col("token").bitwiseAND(MAX_SHINGLE_WEIGHT)
    window_spec = Window.partitionBy("item").orderBy(weight, "token")
    return (
        items.withColumn(
            "needed", floor(rule.min_similarity * _total_weight(col("wanted")))
        )
        .select(
            "item", "size", "needed", "item_print", explode("wanted").alias("token")
        )
        .withColumn("so_far", F.sum(weight).over(window_spec))
        .filter(col("so_far") >= col("needed"))
        .groupBy("token")
        .agg(
            collect_list(struct("item", "size", "needed", "item_print")).alias(
                "holders"
            )
        )
    )


def _build_block_index(
    fingerprints: DataFrame, item_count: int, rule: MatchRule
) -> DataFrame:
    """Index each item by the ``key`` of every block value within the per-block Hamming radius."""
    flip_masks = _bit_flip_masks(-(-64 // rule.blocks), rule.radius // rule.blocks)
    index = (
        fingerprints.select("*", _explode_fingerprint_blocks(col("item_print"), rule))
        .withColumn("flip", explode(lit(flip_masks)))
        .select("item", "item_print", _index_key(col("value").bitwiseXOR(col("flip"))))
    )
    return _broadcast_if_small(index, item_count * rule.blocks * len(flip_masks))


def _find_candidate_segments(documents: DataFrame, items: _BenchmarkIndex) -> DataFrame:
    """Return the text segments with enough benchmark shingle weight to contain a match.

    Segments overlap so that each fully contains the windows starting in its first ``stride`` words.
    """
    texts = documents.select(row_key().alias("row"), "text")
    segment_start = col("place") - col("place") % items.stride
    segment_offsets = (
        _explode_words(texts.select("row", _words("text").alias("words")), items.rule)
        .join(items.weights, "shingle")
        .withColumn(
            "origin", explode(array(segment_start, segment_start - items.stride))
        )
        .filter(
            (col("origin") >= 0) & (col("place") - col("origin") < items.segment_words)
        )
        .groupBy("row", "origin")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") >= min(items.needed.values(), default=0))
        .groupBy("row")
        .agg(collect_list("origin").alias("origins"))
    )
    segments = (
        texts.join(materialize_as_parquet(segment_offsets, "segments"), "row")
        .select("row", "origins", _words("text").alias("words"))
        .select("row", "words", explode("origins").alias("origin"))
        .withColumn("words", F.slice("words", col("origin") + 1, items.segment_words))
    )
    return repartition_for_fanout(
        segments.dropDuplicates(["row", "origin"]), "origin", "row"
    )


def _compute_running_totals(segments: DataFrame, items: _BenchmarkIndex) -> DataFrame:
    """Return each word's weighted shingle (``token``) and running ``totals`` within its segment."""
    increments = {"known": zero_if_null("weight"), **items.counters.of("word_hash")}
    window_spec = Window.partitionBy("row", "origin").orderBy("place")
    window_spec = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    # Non-nullable totals keep the generated loop over windows small enough for the JVM to compile.
    totals = struct(
        *(
            zero_if_null(F.sum(increments[name]).over(window_spec)).alias(name)
            for name in increments
        )
    )
    return (
        _explode_words(segments, items.rule)
        .join(items.weights, "shingle", "left")
        .withColumns({"token": _weighted_shingle(), "totals": totals})
    )


def _aggregate_segments(
    words: DataFrame, items: _BenchmarkIndex, *extra_aggregates: Column
) -> DataFrame:
    """Return each segment's ``tokens``, prefix ``sums``, ``last_start`` and any extra aggregates."""
    sorted_words = sort_array(collect_list(struct("place", "token", "totals")))
    last_start = least(
        lit(items.stride - 1), F.size("places") - items.rule.shingle_words
    )
    sums = concat(array(_zero_totals(items)), "places.totals")
    return (
        words.groupBy("row", "origin")
        .agg(sorted_words.alias("places"), *extra_aggregates)
        .withColumns(
            {"tokens": col("places.token"), "sums": sums, "last_start": last_start}
        )
        .drop("places")
    )


def _zero_totals(items: _BenchmarkIndex) -> Column:
    field_names = "known", *items.counters.names
    return struct(*(lit(0).cast("long").alias(name) for name in field_names))


def _fingerprint_windows(starts: DataFrame, items: _BenchmarkIndex) -> DataFrame:
    """Fingerprint each (``start``, ``size``) window that meets the ``needed`` weight threshold."""
    start = col("start")
    sums = col("sums")
    segment_length = F.size("tokens")
    zeros = _zero_totals(items)
    window_sums = [
        col("after")[name] - col("before")[name] for name in items.counters.names
    ]
    return (
        starts.withColumn("n_words", least("size", segment_length - start))
        .withColumn("n_shingles", col("n_words") - (items.rule.shingle_words - 1))
        .filter(
            sums[start + col("n_shingles")]["known"] - sums[start]["known"]
            >= col("needed")
        )
        .withColumn("before", coalesce(sums[start], zeros))
        .withColumn("after", coalesce(sums[start + col("n_words")], zeros))
        .withColumn(
            "window_print", items.counters.fingerprint(window_sums, col("n_words"))
        )
    )


def _find_candidates_by_probe(segments: DataFrame, items: _BenchmarkIndex) -> DataFrame:
    """Pair windows with same-size items by probe, emitting each pair only at its first probe hit."""
    words = _compute_running_totals(segments, items).join(items.index, "token", "left")
    word_hits = transform("holders", lambda item: struct(item.alias("holder"), "place"))
    hits = sort_array(flatten(collect_list(word_hits))).alias("hits")
    hit = col("hit")
    previous_hit = get("hits", col("number") - 1)
    min_start = greatest(
        lit(0),
        hit["place"] - hit["holder"]["size"] + items.rule.shingle_words,
        when(
            previous_hit["holder"]["item"] == hit["holder"]["item"],
            previous_hit["place"] + 1,
        ),
    )
    max_start = least(hit["place"], "last_start")
    starts = (
        _aggregate_segments(words, items, hits)
        .select("*", posexplode("hits").alias("number", "hit"))
        .filter(min_start <= max_start)
        .select(
            "*", "hit.holder.*", explode(sequence(min_start, max_start)).alias("start")
        )
    )
    diff_bits = col("window_print").bitwiseXOR(col("item_print"))
    return _fingerprint_windows(starts, items).withColumn(
        "hamming", bit_count(diff_bits)
    )


def _find_candidates_within_radius(
    segments: DataFrame, items: _BenchmarkIndex
) -> DataFrame:
    """Pair windows with same-size items within the radius, keeping only the first matching block."""
    rule = items.rule
    min_weight_by_size = map_from_arrays(
        lit(list(items.needed)).cast("array<int>"),
        lit(list(items.needed.values())).cast("array<long>"),
    )
    starts = (
        _aggregate_segments(_compute_running_totals(segments, items), items)
        .withColumn("start", explode(sequence(lit(0), "last_start")))
        .select("*", explode(min_weight_by_size).alias("size", "needed"))
    )
    windows = _fingerprint_windows(starts, items)
    diff_bits = col("window_print").bitwiseXOR(col("item_print"))
    matching_blocks = (
        when(bit_count(bits) <= rule.radius // rule.blocks, block_index)
        for block_index, bits in enumerate(_split_fingerprint(diff_bits, rule))
    )
    return (
        windows.select("*", _explode_fingerprint_blocks(col("window_print"), rule))
        .select("*", _index_key(col("value")))
        .join(items.index, "key")
        .withColumn("hamming", bit_count(diff_bits))
        .filter(
            (col("hamming") <= rule.radius)
            & (col("block") == coalesce(*matching_blocks))
        )
    )


def _words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_words(rows: DataFrame, rule: MatchRule) -> DataFrame:
    """Explode ``words`` into each word's position (``place``), hash and the ``shingle`` it starts."""
    next_words = (
        get("words", col("place") + offset) for offset in range(1, rule.shingle_words)
    )
    hashes = {"word_hash": xxhash64("word"), "shingle": xxhash64("word", *next_words)}
    # A non-outer explode would make Spark tokenize each text twice, once to filter out empty arrays.
    exploded = rows.select("*", posexplode_outer("words").alias("place", "word"))
    return exploded.withColumns(hashes).drop("words", "word")


def _weighted_shingle() -> Column:
    weight = coalesce("weight", lit(MAX_SHINGLE_WEIGHT))
    return col("shingle").bitwiseAND(~MAX_SHINGLE_WEIGHT).bitwiseOR(weight)


def _total_weight(shingles: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        shingles,
        zero,
        lambda acc, shingle: acc + shingle.bitwiseAND(MAX_SHINGLE_WEIGHT),
    )


def _split_fingerprint(fingerprint: Column, rule: MatchRule) -> list[Column]:
    boundaries = [
        64 * block_index // rule.blocks for block_index in range(rule.blocks + 1)
    ]
    return [
        shiftrightunsigned(fingerprint, low).bitwiseAND((1 << high - low) - 1)
        for low, high in zip(boundaries, boundaries[1:], strict=False)
    ]


def _explode_fingerprint_blocks(fingerprint: Column, rule: MatchRule) -> Column:
    return posexplode(array(*_split_fingerprint(fingerprint, rule))).alias(
        "block", "value"
    )


def _index_key(block_value: Column) -> Column:
    """Pack the window size, block index and block value into a single 64-bit join key."""
    return (
        shiftleft(col("size").cast("long") * 64 + col("block"), 32) + block_value
    ).alias("key")


def _bit_flip_masks(bits: int, max_flips: int) -> list[int]:
    bit_subsets = (
        subset
        for count in range(max_flips + 1)
        for subset in combinations(range(bits), count)
    )
    return [sum(1 << bit for bit in subset) for subset in bit_subsets]


def _broadcast_if_small(table: DataFrame, value_count: int) -> DataFrame:
    return (
        broadcast(table) if value_count <= MAX_BROADCAST_VALUES else table.hint("merge")
    )
