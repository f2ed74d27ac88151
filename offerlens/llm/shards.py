"""Find duplicate windows in passages, first per shard with a suffix array, then across shards.

A window is resolved locally if its shard contains every occurrence of its anchor. Each shard
deduplicates the remaining windows and shuffles them, in suffix order, to their anchor's partition,
where the sorted runs are merged. Adjacent windows share bytes in the shuffled payload.

A hot anchor would skew its partition, so its windows are shuffled as 128-bit digests instead and
distributed across all partitions by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from offerlens.llm import arrays
from offerlens.llm.frames import Store, group_count
from offerlens.llm.passages import SEGMENT_DTYPE
from offerlens.llm.suffix_array import lcp_array, merge_sorted_runs, suffix_array

SHARD_BYTES = 1 << 19
MAX_ANCHOR_TOTAL = 512
DIGEST_BYTES = 16
# Key bytes per partition in the worst case, where no window is resolved within its shard.
KEY_BYTES_PER_PART = 96 * 1024 * 1024

RESOLVED_PART = -1
# The offset of a window's key in the shuffled payload, and the window's position in its passage.
ENTRY_DTYPE = np.dtype([("at", "<u4"), ("start", "<u4"), ("passage", "<i8")])
SPANS_SCHEMA = pa.schema(
    {"passage": pa.int64(), "start": pa.int64(), "stop": pa.int64()}
)
RUNS_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "width": pa.int64(),
        "data": pa.binary(),
        "entries": pa.binary(),
    }
)


def repeated_spans(
    passages: DataFrame,
    window_size: int,
    symbol_dtype: np.dtype,
    store: Store,
    shard_bytes: int,
    max_anchor_total: int,
) -> DataFrame:
    """Return the symbol spans (``passage``, ``start``, ``stop``) covered by duplicate windows.

    ``passages`` contains the distinct candidate passages, each with an id (``passage``), a ``size``
    and its occurrence count in the corpus (``copies``). The returned spans may overlap.
    """
    total_windows = passages.agg(F.sum(col("size") - window_size + 1)).first()[0] or 0
    n_partitions_by_width = {
        key_width: group_count(
            passages.sparkSession, total_windows * (key_width + 64), KEY_BYTES_PER_PART
        )
        for key_width in (window_size * symbol_dtype.itemsize, DIGEST_BYTES)
    }
    combined_schema = pa.unify_schemas([SPANS_SCHEMA, RUNS_SCHEMA])

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_size(
                batch["size"].to_numpy() * symbol_dtype.itemsize, shard_bytes
            ):
                tables = Shard(batch[row_slice], window_size, symbol_dtype).findings(
                    n_partitions_by_width, max_anchor_total
                )
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).to_batches()

    def merge_partition(runs: pa.Table) -> pa.Table:
        return _merge_runs(runs, window_size)

    salt = pmod(xxhash64("passage"), ceil(col("home_total") / max_anchor_total))
    shard_results = store(
        passages.repartition("home", salt)
        .sortWithinPartitions("home")
        .select("passage", "copies", "size", "data", "segments")
        .mapInArrow(process_shards, from_arrow_schema(combined_schema))
    )
    runs = shard_results.where("part IS NOT NULL").select(RUNS_SCHEMA.names)
    cross_shard_spans = runs.groupBy("part", "width").applyInArrow(
        merge_partition, from_arrow_schema(SPANS_SCHEMA)
    )
    return (
        shard_results.where("part IS NULL")
        .select(SPANS_SCHEMA.names)
        .union(cross_shard_spans)
    )


class Shard:
    """The windows of a batch of passages, sorted in suffix order with duplicates flagged."""

    def __init__(
        self, passages: pa.RecordBatch, window_size: int, symbol_dtype: np.dtype
    ):
        self._window = window_size
        self._passage_ids = passages["passage"].to_numpy()
        self._data, self._offsets = arrays.unpack_binary(passages["data"], symbol_dtype)
        self._segments, segment_offsets = arrays.unpack_binary(
            passages["segments"], SEGMENT_DTYPE
        )
        self._passage_of = arrays.row_indices(np.diff(segment_offsets))
        self._copies = passages["copies"].to_numpy()[self._passage_of]

        n_windows = self._segments["n_windows"]
        self._first = (
            arrays.lengths_to_offsets(n_windows)[:-1]
            + (window_size - 1) * self._passage_of
        )
        # Suffixes too close to the end of their passage to form a full window have no segment (-1).
        self._segment_at = np.full(len(self._data), -1, np.int32)
        self._segment_at[arrays.concat_ranges(self._first, n_windows)] = (
            arrays.row_indices(n_windows)
        )

        order = suffix_array(self._data, window_size)
        group_ids = np.cumsum(lcp_array(self._data, order, window_size) < window_size)
        is_window = self._segment_at[order] >= 0
        windows, (starts, counts) = order[is_window], arrays.runs(group_ids[is_window])
        self._distinct = np.minimum.reduceat(windows, starts)
        is_duplicate = (counts > 1) | (
            self._copies[self._segment_at[self._distinct]] > 1
        )
        self._is_repeated = np.zeros(len(self._data), bool)
        self._is_repeated[windows] = np.repeat(is_duplicate, counts)

    def findings(
        self, n_partitions_by_width: dict[int, int], max_anchor_total: int
    ) -> list[pa.Table]:
        """Return the shard's local duplicate spans and its sorted runs for the cross-shard merge."""
        anchor_ids = arrays.factorize(self._segments["anchor"])
        local_totals = np.bincount(anchor_ids, self._segments["weight"] * self._copies)[
            anchor_ids
        ]
        is_unresolved = local_totals < self._segments["total"]
        unresolved = self._distinct[is_unresolved[self._segment_at[self._distinct]]]
        is_hot = (
            self._segments["total"][self._segment_at[unresolved]] > max_anchor_total
        )
        return [
            _windows_to_spans(
                *self._locate(np.flatnonzero(self._is_repeated)), self._window
            ),
            self._suffix_runs(
                unresolved[~is_hot],
                n_partitions_by_width[self._window * self._data.itemsize],
            ),
            self._digest_runs(unresolved[is_hot], n_partitions_by_width[DIGEST_BYTES]),
        ]

    def _locate(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        passage_indices = self._passage_of[self._segment_at[windows]]
        return (
            self._passage_ids[passage_indices],
            windows - self._offsets[passage_indices],
        )

    def _suffix_runs(self, windows: np.ndarray, n_partitions: int) -> pa.Table:
        segment_partitions = self._segments["anchor"] % n_partitions
        windows = windows[
            np.argsort(segment_partitions[self._segment_at[windows]], kind="stable")
        ]
        segment_indices = self._segment_at[windows]
        used_segments = np.flatnonzero(np.bincount(segment_indices))
        used_segments = used_segments[np.argsort(segment_partitions[used_segments])]
        sizes = self._segments["n_windows"][used_segments] + self._window - 1
        data, offsets = arrays.unpack_binary(
            arrays.extract_byte_ranges(self._data, self._first[used_segments], sizes)
        )
        offset_shifts = np.zeros(len(segment_partitions), np.int64)
        itemsize = self._data.itemsize
        offset_shifts[used_segments] = (
            offsets[:-1] - itemsize * self._first[used_segments]
        )
        data_offsets = offsets[
            np.append(
                arrays.runs(segment_partitions[used_segments])[0], len(used_segments)
            )
        ]
        key_offsets = itemsize * windows + offset_shifts[segment_indices]
        return self._runs(
            windows,
            segment_partitions[segment_indices],
            itemsize * self._window,
            data,
            data_offsets,
            key_offsets,
        )

    def _digest_runs(self, windows: np.ndarray, n_partitions: int) -> pa.Table:
        view = memoryview(self._data)
        digests = (
            xxhash.xxh3_128_digest(view[start : start + self._window])
            for start in windows.tolist()
        )
        keys = np.fromiter(digests, f"S{DIGEST_BYTES}", len(windows))
        order = np.argsort(keys)
        data = keys[order].view(np.uint8)
        # Digest partitions use negative ids to avoid colliding with window partitions of any width.
        partition_ids = ~(
            data.view(">u4")[:: DIGEST_BYTES // 4].astype(np.int64) * n_partitions >> 32
        )
        data_offsets = DIGEST_BYTES * arrays.lengths_to_offsets(
            arrays.runs(partition_ids)[1]
        )
        key_offsets = DIGEST_BYTES * np.arange(len(windows))
        return self._runs(
            windows[order], partition_ids, DIGEST_BYTES, data, data_offsets, key_offsets
        )

    def _runs(
        self,
        windows: np.ndarray,
        partition_ids: np.ndarray,
        key_width: int,
        data: np.ndarray,
        data_offsets: np.ndarray,
        key_offsets: np.ndarray,
    ) -> pa.Table:
        """Build one row per partition from windows sorted by partition id.

        ``key_offsets`` gives the position of each window's key in ``data``.
        """
        starts, counts = arrays.runs(partition_ids)
        entries = np.empty(len(windows), ENTRY_DTYPE)
        entries["at"] = key_offsets - np.repeat(data_offsets[:-1], counts)
        entries["passage"], entries["start"] = self._locate(windows)
        # Known duplicates are shuffled only so that other shards' windows can match them.
        is_known_duplicate = self._is_repeated[windows]
        entries["passage"][is_known_duplicate], entries["start"][is_known_duplicate] = (
            RESOLVED_PART,
            0,
        )
        packed = arrays.pack_binary(data, data_offsets), arrays.pack_binary(
            entries, arrays.lengths_to_offsets(counts)
        )
        return pa.table(
            [partition_ids[starts], np.full(len(starts), key_width), *packed],
            schema=RUNS_SCHEMA,
        )


def _merge_runs(runs: pa.Table, window_size: int) -> pa.Table:
    key_width = runs["width"][0].as_py()
    data, data_offsets = arrays.unpack_binary(runs["data"])
    entries, run_offsets = arrays.unpack_binary(runs["entries"], ENTRY_DTYPE)
    key_offsets = entries["at"] + np.repeat(data_offsets[:-1], np.diff(run_offsets))
    keys = np.ndarray(len(data) - key_width + 1, f"S{key_width}", data, strides=1)
    duplicates = entries[
        merge_sorted_runs(keys, key_offsets, run_offsets)
        & (entries["passage"] != RESOLVED_PART)
    ]
    duplicates = duplicates[np.lexsort((duplicates["start"], duplicates["passage"]))]
    return _windows_to_spans(
        duplicates["passage"], duplicates["start"].astype(np.int64), window_size
    )


def _windows_to_spans(
    passage_ids: np.ndarray, starts: np.ndarray, window_size: int
) -> pa.Table:
    """Merge each run of consecutive windows into a single symbol span."""
    run_starts, run_lengths = arrays.runs(passage_ids, starts - np.arange(len(starts)))
    return pa.table(
        [
            passage_ids[run_starts],
            starts[run_starts],
            starts[run_starts] + run_lengths + window_size - 1,
        ],
        schema=SPANS_SCHEMA,
    )
