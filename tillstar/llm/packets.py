"""Shuffle numpy arrays as compressed packets.

Shuffling one row per n-gram costs about 40 bytes each, several times the size of the source text. A packet batches
all data from one task to one shard into a single row, at two to four bytes per n-gram. Spark shuffles, sorts and
stores packets as ordinary rows.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from tillstar.llm.tasks import Columns, shuffle_cleanup, map_partitions
from tillstar.operators.frames import union_all
from tillstar.sources import files
from tillstar.sources.scratch import new_scratch_path

_PACKET_SCHEMA = "kind string, to long, sender long, data binary, figures array<double>"

# Per-array header: dtype code, length and number of bytes stored per value.
_HEADER = struct.Struct("<cqB")

# The payloads are large and already compressed.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Packet(NamedTuple):
    """Arrays sent between blocks or shards, tagged with a ``kind``. ``figures`` are metrics summed on write."""

    kind: str
    to: int
    sender: int
    data: bytes
    figures: Sequence[float]

    @classmethod
    def of(
        cls,
        kind: str,
        to: int,
        sender: int,
        *arrays: np.ndarray,
        figures: Sequence[float] = (),
    ) -> Packet:
        """Build a packet from arrays, compressing each byte plane separately because the high bytes rarely vary."""
        compressor = zstandard.ZstdCompressor(level=1).compressobj()
        chunks = []
        for array in arrays:
            planes = (
                np.ascontiguousarray(array)
                .view(np.uint8)
                .reshape(len(array), array.itemsize)
                .T
            )
            if array.dtype.kind in "iu" and array.min(initial=0) >= 0:
                planes = planes[: (int(array.max(initial=0)).bit_length() + 7) // 8]
            chunks.append(
                compressor.compress(
                    _HEADER.pack(array.dtype.char.encode(), len(array), len(planes))
                )
            )
            for plane in planes:
                chunks += [
                    compressor.compress(plane.tobytes()),
                    compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                ]
        return cls(
            kind,
            int(to),
            int(sender),
            b"".join([*chunks, compressor.flush()]),
            list(map(float, figures)),
        )

    def arrays(self) -> list[np.ndarray]:
        """Decompress the payload into the original arrays."""
        payload = zstandard.ZstdDecompressor().decompressobj().decompress(self.data)
        offset = 0
        decoded = []
        while offset < len(payload):
            type_code, length, width = _HEADER.unpack_from(payload, offset)
            array = np.zeros(length, type_code.decode())
            planes = np.frombuffer(
                payload, np.uint8, width * length, offset + _HEADER.size
            ).reshape(width, length)
            for byte_index, plane in enumerate(planes):
                array.view(np.uint8)[byte_index :: array.itemsize] = plane
            decoded.append(array)
            offset += _HEADER.size + width * length
        return decoded


class Inbox:
    """All packets for one destination, grouped by kind and ordered by sender."""

    def __init__(self, packets: Iterable[Packet]) -> None:
        self._by_kind = defaultdict(list)
        for packet in packets:
            self._by_kind[packet.kind].append(packet)

    def by_sender(self, kind: str) -> dict[int, list[np.ndarray]]:
        """Return the arrays of each packet of the given kind, keyed by sender."""
        return {packet.sender: packet.arrays() for packet in self._by_kind[kind]}

    def joined(self, kind: str) -> list[np.ndarray]:
        """Concatenate the arrays at each position across all packets of the given kind."""
        return [
            np.concatenate(chunks) for chunks in zip(*self.by_sender(kind).values())
        ]


class PacketStore:
    """Packets materialized to scratch storage, so they are computed once and survive executor loss.

    One ``short_lived`` kind can be partitioned separately and deleted early, at the cost of a sort and more files.
    """

    def __init__(
        self,
        packets: DataFrame,
        label: str,
        figures: int = 1,
        short_lived: str | None = None,
    ) -> None:
        self._spark = packets.sparkSession
        observation = Observation()
        self._folder = new_scratch_path(self._spark, label)
        sums = (F.sum(get("figures", i)).alias(f"sum_{i}") for i in range(figures))
        partition_cols = (
            {"short_lived": col("kind") == short_lived} if short_lived else {}
        )
        writer = (
            packets.observe(observation, *sums)
            .withColumns(partition_cols)
            .write.options(**_PARQUET_OPTIONS)
        )
        with shuffle_cleanup(self._spark):
            writer.parquet(self._folder, partitionBy=list(partition_cols))
        self.figures = [total or 0.0 for total in observation.get.values()]

    def take(self, *kinds: str) -> DataFrame:
        """Read the packets of the given kinds."""
        stored_df = self._spark.read.schema(_PACKET_SCHEMA).parquet(self._folder)
        return stored_df.filter(col("kind").isin(*kinds)).select(*Packet._fields)

    def discard(self, only_short_lived: bool = False) -> None:
        """Delete all stored packets, or only the short-lived ones. Deleted packets must not be read afterwards."""
        folder = (
            files.join(self._folder, "short_lived=true")
            if only_short_lived
            else self._folder
        )
        filesystem, hadoop_path = files.resolve_hadoop_path(self._spark, folder)
        filesystem.delete(hadoop_path, True)


def scatter(
    kind: str,
    dest_ids: np.ndarray,
    sender: int,
    get_arrays: Callable[[slice], Iterable],
) -> Iterator[Packet]:
    """Yield one packet per destination in the sorted ``dest_ids``, calling ``get_arrays`` on its slice for the data."""
    unique_ids, starts, lengths = np.unique(
        dest_ids, return_index=True, return_counts=True
    )
    for dest, start, length in zip(unique_ids, starts, lengths):
        yield Packet.of(kind, dest, sender, *get_arrays(slice(start, start + length)))


def gaps(ascending: np.ndarray) -> np.ndarray:
    """Delta-encode sorted values for much better compression. Decode with ``cumsum``."""
    return np.diff(ascending, prepend=ascending.dtype.type(0))


def map_blocks_to_packets(
    df: DataFrame, func: Callable[[int, pa.RecordBatch], Iterable[Packet]]
) -> DataFrame:
    """Call ``func`` with a unique block id and each record batch, and return the resulting packets."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, batch in enumerate(
            batches, TaskContext.get().partitionId() << 24
        ):
            yield _packets_to_columns(func(block_id, batch))

    return map_partitions(df, process_partition, _PACKET_SCHEMA)


def flat_map_packets(
    packets: DataFrame, func: Callable[[Packet], Iterable[Packet]]
) -> DataFrame:
    """Apply ``func`` to each packet and flatten the results, without a shuffle."""
    return map_partitions(
        packets,
        lambda batches: map(_packets_to_columns, map(func, _read_packets(batches))),
        _PACKET_SCHEMA,
    )


def deliver(
    packets: Iterable[DataFrame], func: Callable[[int, Inbox], Iterable[Packet]]
) -> DataFrame:
    """Shuffle packets by destination, apply ``func`` to each inbox and return the resulting packets."""
    return shuffle_and_reduce(
        packets,
        lambda dest, group: [_packets_to_columns(func(dest, Inbox(group)))],
        _PACKET_SCHEMA,
    )


def shuffle_and_reduce(
    packets: Iterable[DataFrame],
    func: Callable[[int, Iterator[Packet]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle packets by destination and stream each group, sorted by kind and sender, to ``func`` to produce rows."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for dest, group in groupby(_read_packets(batches), attrgetter("to")):
            yield from func(dest, group)

    shuffled_df = (
        union_all(packets)
        .repartition("to")
        .sortWithinPartitions("to", "kind", "sender")
    )
    return map_partitions(shuffled_df, process_partition, schema)


def _read_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Packet]:
    return (Packet(**row) for batch in batches for row in batch.to_pylist())


def _packets_to_columns(packets: Iterable[Packet]) -> Columns:
    packets = list(packets)
    return {
        name: [getattr(packet, name) for packet in packets] for name in Packet._fields
    }
