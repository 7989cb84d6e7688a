"""Cross-document line deduplication using a sharded minimal perfect hash.

A line's *key* is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
Document frequency is computed for each key hash across the corpus. Hashes that occur in more than
one document are partitioned into bounded shards, where a perfect hash maps each to a slot in three
flat arrays: fingerprint, document count, and the id of the document that retains the line. The
fingerprint check rejects all other lines, so the bulk of the corpus takes no space in the index.

Lines are looked up in these arrays rather than joined. A small index is broadcast to the executors.
A large index stays sharded, and the line hashes are shuffled to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from duebook.llm.corpus import row_key
from duebook.llm.groups import GroupSummary, materialise_with_metric
from duebook.llm.perfect_hash import PerfectHash
from duebook.llm.tasks import add_computed_columns, unique_column_name
from duebook.llm.words import counts_to_offsets, offsets_to_parent_indices, encode_utf8
from duebook.plans.workspace import materialize_as_parquet

LINES_PER_SHARD = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20

_SHARD_ARRAY_DTYPES = {
    "bits": "<u8",
    "level_offsets": "<i8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "keepers": "<i8",
}
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 3,
    min_chars: int = 20,
    shard_lines: int = LINES_PER_SHARD,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    A line is removed if its key has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` documents, except from the one with the highest ``doc_id``. ``shard_lines``
    and ``max_broadcast_bytes`` only tune execution and never affect the result.

    A null text is treated as one empty line, and texts are never truncated. Rows with the same id
    count as one document. Rows with a null id are not counted and never retain a repeated line.
    Other columns are preserved unless an output column has the same name. Empty input produces
    empty output.
    """
    if min_documents < 2:
        raise ValueError("A line is repeated only if at least two documents hold it")
    index = LineIndex.build(documents, min_chars, shard_lines)
    if index.size_bytes() <= max_broadcast_bytes:
        return index.probe_locally(documents, min_documents)
    return index.probe_at_shards(documents, min_documents)


@dataclass(frozen=True)
class LineIndex:
    """Index of a corpus's repeated lines, materialised with one row of arrays per shard."""

    shards: DataFrame
    shard_count: int
    shard_lines: int
    min_chars: int

    @classmethod
    def build(cls, documents: DataFrame, min_chars: int, shard_lines: int) -> LineIndex:
        """Index keys of at least ``min_chars`` code points that occur in two or more documents."""
        lines = _explode_lines(documents, min_chars).groupBy("high", "low")
        lines = lines.agg(
            count_distinct("id").alias("count"), F.max("id").alias("keeper")
        )
        repeated, count = materialise_with_metric(
            lines.filter(col("count") > 1), "lines", F.count("*")
        )
        shard_count = max(1, math.ceil(count / shard_lines))
        schema = ", ".join(
            ["shard long", *(f"{name} binary" for name in _SHARD_ARRAY_DTYPES)]
        )
        by_shard = repeated.withColumn("shard", pmod("high", lit(shard_count))).groupBy(
            "shard"
        )
        shards = materialize_as_parquet(
            by_shard.applyInArrow(_build_shard, schema), "line-index"
        )
        return cls(shards, shard_count, shard_lines, min_chars)

    def size_bytes(self) -> int:
        """Return the total size of the shard arrays in bytes."""
        return (
            self.shards.agg(F.sum(sum(map(octet_length, _SHARD_ARRAY_DTYPES)))).first()[
                0
            ]
            or 0
        )

    def probe_locally(self, documents: DataFrame, min_documents: int) -> DataFrame:
        """Remove repeated lines by broadcasting the index, which avoids shuffling text."""
        shards_by_id = {
            row["shard"]: _Shard(row) for row in self.shards.toArrow().to_pylist()
        }
        broadcast_shards = documents.sparkSession.sparkContext.broadcast(shards_by_id)
        shard_count = self.shard_count
        min_chars = self.min_chars

        def deduplicate_batch(texts: pa.Array, ids: pa.Array) -> list:
            keys, line_numbers, offsets = _hash_lines(texts, min_chars)
            doc_ids = ids.cast(pa.int64()).take(offsets_to_parent_indices(offsets))
            shard_ids = keys[:, 0] % shard_count
            drop_mask = np.zeros(len(keys), bool)
            for shard_id, shard in broadcast_shards.value.items():
                indices = np.flatnonzero(shard_ids == shard_id)
                drop_mask[indices] = shard.drops(
                    keys[indices], doc_ids.take(indices), min_documents
                )
            return _remove_lines(
                texts,
                np.split(
                    line_numbers[drop_mask], counts_to_offsets(drop_mask)[offsets[1:-1]]
                ),
            )

        return add_computed_columns(
            documents, deduplicate_batch, _RESULT_SCHEMA, "text", "doc_id"
        )

    def probe_at_shards(self, documents: DataFrame, min_documents: int) -> DataFrame:
        """Remove repeated lines by shuffling line hashes to shards, replicating hot shards."""

        def probe_shard(lines: pa.Table, shard_table: pa.Table) -> pa.Table:
            drop_mask = np.zeros(len(lines), bool)
            for row in shard_table.to_pylist():
                drop_mask = _Shard(row).drops(
                    _extract_keys(lines), lines["id"].combine_chunks(), min_documents
                )
            return lines.filter(drop_mask).select(["row", "number"])

        shard_id = pmod("high", lit(self.shard_count))
        probes = materialize_as_parquet(
            _explode_lines(documents, self.min_chars).withColumn("shard", shard_id),
            "probes",
        )
        probe_counts = GroupSummary.of(probes, "shard")
        replica_count = ceil(col("members") / self.shard_lines)
        salted_probes = probe_counts.join(probes).withColumn(
            "copy", pmod(xxhash64("row", "number"), replica_count)
        )
        replicas = self.shards.join(
            probe_counts.table.toDF("shard", "members"), "shard"
        )
        replicas = replicas.withColumn(
            "copy", explode(sequence(lit(0), replica_count - 1))
        )
        key_col = unique_column_name(documents, "key")
        numbers_col = unique_column_name(documents, "numbers")
        lines_to_drop = (
            salted_probes.groupBy("shard", "copy")
            .cogroup(replicas.groupBy("shard", "copy"))
            .applyInArrow(probe_shard, salted_probes.select("row", "number").schema)
            .groupBy(col("row").alias(key_col))
            .agg(collect_set("number").alias(numbers_col))
        )
        joined = documents.join(
            materialize_as_parquet(lines_to_drop, "dropped-lines"),
            row_key() == col(key_col),
            "left",
        )
        deduplicated = add_computed_columns(
            joined,
            lambda texts, to_drop: _remove_lines(texts, to_drop.to_pylist()),
            _RESULT_SCHEMA,
            "text",
            numbers_col,
        )
        return deduplicated.drop(key_col, numbers_col)


class _Shard:
    """An index shard deserialised for lookups."""

    def __init__(self, row: dict) -> None:
        arrays = (
            np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        )
        bits, level_offsets, self._fingerprints, self._counts, self._keepers = arrays
        self._function = PerfectHash(bits, level_offsets)

    def drops(
        self, keys: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the lines to remove from their documents."""
        slots = self._function.slots(keys)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        is_retained = self._keepers[slots] == doc_ids.fill_null(0).to_numpy()
        is_retained &= doc_ids.is_valid().to_numpy(zero_copy_only=False)
        return is_indexed & (self._counts[slots] >= min_documents) & ~is_retained


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "bits": perfect_hash.bits,
        "level_offsets": perfect_hash.level_offsets,
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(lines["count"].to_numpy()[slot_order], 2**32 - 1),
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    serialised = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **serialised})


def _extract_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()])


def _hash_lines(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return key hashes, line numbers and per-text offsets, skipping keys under ``min_chars``."""
    digests, line_numbers, offsets = [], [], [0]
    for text in encode_utf8(texts):
        # On bytes, lower() and strip() affect ASCII only. A code point takes up to four bytes.
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                digests.append(xxhash.xxh3_128_digest(key))
                line_numbers.append(line_number)
        offsets.append(len(line_numbers))
    keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    return keys, np.array(line_numbers, np.int32), np.array(offsets, np.int32)


def _explode_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list[pa.Array]:
        keys, line_numbers, offsets = _hash_lines(texts, min_chars)
        lines = pa.StructArray.from_arrays(
            [*keys.T, line_numbers], ["high", "low", "number"]
        )
        return [pa.ListArray.from_arrays(offsets, lines)]

    doc_id = col("doc_id").cast("long").alias("id")
    texts = documents.select(doc_id, row_key().alias("row"), "text")
    lines = add_computed_columns(
        texts,
        hash_batch,
        "lines array<struct<high long, low long, number int>>",
        "text",
    )
    return lines.select("id", "row", inline("lines"))


def _remove_lines(
    texts: pa.Array, lines_to_drop: Iterable[Iterable[int] | None]
) -> list:
    results = []
    for text, line_numbers in zip(encode_utf8(texts), lines_to_drop, strict=True):
        lines, to_drop = text.split(b"\n"), set(
            () if line_numbers is None else line_numbers
        )
        cleaned_text = b"\n".join(
            line for line_number, line in enumerate(lines) if line_number not in to_drop
        )
        results.append((cleaned_text, len(lines), len(to_drop)))
    return list(zip(*results, strict=True))
