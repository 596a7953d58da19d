"""Shuffle large integer arrays as compressed messages.

One row per token costs Spark about a microsecond and twenty bytes in every shuffle. A message
(`Parcel`) batches all data from one task to another in a single row, at 2-3 bytes per value.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from notelake.llm.texts import sizes_to_offsets, segment_indices, splitmix64

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"to": pa.int64(), "kind": pa.string(), "sender": pa.int64(), "body": pa.binary()}
)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)
# Minimum number of values at which compressing each byte plane as its own block pays off.
BYTE_PLANE_THRESHOLD = 1000
_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


class Parcel(NamedTuple):
    """A message of compressed int64 arrays, addressed to a shard."""

    to: int
    kind: str
    sender: int
    body: bytes

    @classmethod
    def of(cls, to: int, kind: str, sender: int, *arrays: np.ndarray) -> "Parcel":
        """Serialise arrays into a message, using byte planes so that small values compress well."""
        header = [len(arrays), *map(len, arrays)]
        planes = (
            np.concatenate((header, *arrays), dtype="<i8")
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        )
        if planes.shape[1] < BYTE_PLANE_THRESHOLD:
            return cls(to, kind, sender, _COMPRESSOR.compress(planes.copy()))
        compressor = _COMPRESSOR.compressobj(planes.size)
        blocks = [
            compressor.compress(plane.copy())
            + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        return cls(to, kind, sender, b"".join(blocks) + compressor.flush())

    def arrays(self) -> list[np.ndarray]:
        planes = np.frombuffer(_DECOMPRESSOR.decompress(self.body), np.uint8).reshape(
            8, -1
        )
        values = planes.T.copy().view("<i8").ravel()
        num_arrays = values.item(0)
        offsets = accumulate(
            values[1 : 1 + num_arrays].tolist(), initial=1 + num_arrays
        )
        return [values[start:end] for start, end in pairwise(offsets)]


Inbox = dict[str, list[Parcel]]


def to_arrow_table(messages: Iterable[Parcel]) -> pa.Table:
    """Convert messages to an Arrow table matching `MESSAGE_SCHEMA`."""
    return pa.Table.from_pylist(
        [message._asdict() for message in messages], _MESSAGE_ARROW_SCHEMA
    )


def build_inbox(table: pa.Table) -> Inbox:
    """Group messages by kind, sorted by sender."""
    inbox = defaultdict(list)
    for row in table.sort_by("sender").to_pylist():
        inbox[row["kind"]].append(Parcel(**row))
    return inbox


def apply_per_shard(
    messages: DataFrame, handler: Callable[[int, Inbox], Iterable[Parcel]]
) -> DataFrame:
    """Group messages by destination shard and return the messages `handler` emits for each."""

    def handle_group(table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return to_arrow_table(handler(table["to"][0].as_py(), build_inbox(table)))

    return messages.groupBy("to").applyInArrow(handle_group, MESSAGE_SCHEMA)


def delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Delta-encode ascending values so that they compress better. Decode with `cumsum`."""
    return np.diff(sorted_values, prepend=0)


class Mail(NamedTuple):
    """A columnar batch of integer rows, split into segments with one sender and recipient each."""

    recipients: np.ndarray
    senders: np.ndarray
    sizes: np.ndarray
    columns: Sequence[np.ndarray]

    @classmethod
    def of(cls, messages: list[Parcel], num_columns: int = 0) -> "Mail":
        """Decode messages into one batch. Empty input gives `num_columns` empty columns."""
        parts = [message.arrays() for message in messages] or [
            np.empty((3 + num_columns, 0), np.int64)
        ]
        recipients, senders, sizes, *columns = map(
            np.concatenate, zip(*parts, strict=True)
        )
        return cls(recipients, senders, sizes, columns)

    def as_sent(self) -> list[np.ndarray]:
        """Return the columns passed to `Exchange.send`, delta-decoding the first per segment."""
        prefix_sums = sizes_to_offsets(self.columns[0])
        segment_bases = prefix_sums[sizes_to_offsets(self.sizes)[:-1]]
        return [
            prefix_sums[1:] - np.repeat(segment_bases, self.sizes),
            *self.columns[1:],
        ]

    def rows_of(self, segments: np.ndarray) -> np.ndarray:
        """Return the concatenated row indices into `columns` for the given segments."""
        return segment_indices(
            sizes_to_offsets(self.sizes)[segments], self.sizes[segments]
        )


@dataclass(frozen=True)
class Exchange:
    """Routes rows to shards by key, and routes the replies back to the senders.

    The shard count grows with the corpus, so one message per shard would eventually hold a single
    row. Above `fan_out` shards, rows are therefore routed through multiple shuffles, as in a tree
    aggregation, to keep messages large. With several replicas per shard (`copies`), each sender
    always uses the same replica.
    """

    shards: int
    fan_out: int
    copies: int = 1

    def send(
        self,
        kind: str,
        sender: int,
        keys: np.ndarray,
        sorted_column: np.ndarray,
        *other_columns: np.ndarray
    ) -> Iterator[Parcel]:
        """Build messages with one row per key from ascending `sorted_column` and any others."""
        order, shards = self._by_shard(keys)
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        deltas = delta_encode(sorted_column[order])
        deltas[starts] = sorted_column[order[starts]]
        senders = np.full(len(starts), sender)
        sizes = np.diff(starts, append=len(keys))
        recipients = shards[starts] + splitmix64(senders) % self.copies * self.shards
        columns = [deltas, *(column[order] for column in other_columns)]
        return self._pack(
            kind, Mail(recipients, senders, sizes, columns), self._spans[0]
        )

    def reply(
        self, kind: str, requests: Mail, *columns: np.ndarray
    ) -> Iterator[Parcel]:
        """Build messages with one reply row per row of `requests`, addressed to its sender."""
        replies = Mail(requests.senders, requests.recipients, requests.sizes, columns)
        return self._pack(kind, replies, self._spans[0])

    def gather(self, keys: np.ndarray, replies: list[Parcel]) -> np.ndarray:
        """Return the reply columns in the order of the original request keys."""
        batch = Mail.of(replies)
        row_indices = np.empty(len(keys), np.int64)
        row_indices[self._by_shard(keys)[0]] = batch.rows_of(np.argsort(batch.senders))
        return np.array([column[row_indices] for column in batch.columns])

    def relayed(self, messages: DataFrame, *kinds: str) -> DataFrame:
        """Route messages of the given kinds through all but the final shuffle."""
        for span in self._spans[1:]:
            messages = apply_per_shard(messages, partial(self._relay, kinds, span))
        return messages

    @property
    def _spans(self) -> list[int]:
        """Number of destination shards that share a message in each shuffle."""
        num_slots = self.shards * self.copies
        num_shuffles = max(ceil(log2(num_slots) / log2(self.fan_out)), 1)
        return [
            ceil(num_slots ** (1 / num_shuffles)) ** level
            for level in reversed(range(num_shuffles))
        ]

    def _by_shard(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shards = (splitmix64(keys) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shards, kind="stable")
        return order, shards[order].astype(np.int64)

    def _relay(
        self, kinds: Sequence[str], span: int, _: int, inbox: Inbox
    ) -> Iterator[Parcel]:
        for kind, messages in inbox.items():
            yield from (
                self._pack(kind, Mail.of(messages), span) if kind in kinds else messages
            )

    def _pack(self, kind: str, batch: Mail, span: int) -> Iterator[Parcel]:
        """Build messages, salting the rows for `span` recipients by sender into `span` groups."""
        next_hops = batch.recipients
        if span > 1:
            # Shard ids map to their own slot; sparse block ids are hashed across the same slots.
            num_slots = self.shards * self.copies
            slots = (next_hops + splitmix64(next_hops // num_slots)) % num_slots
            next_hops = slots - slots % span + splitmix64(batch.senders) % span
        order = np.argsort(next_hops, kind="stable")
        unique_hops, starts = np.unique(next_hops[order], return_index=True)
        hop_rows = np.split(
            batch.rows_of(order), sizes_to_offsets(batch.sizes[order])[starts[1:]]
        )
        for hop, segments, rows in zip(
            unique_hops.tolist(), np.split(order, starts[1:]), hop_rows
        ):
            headers = (
                batch.recipients[segments],
                batch.senders[segments],
                batch.sizes[segments],
            )
            columns = (column[rows] for column in batch.columns)
            yield Parcel.of(hop, kind, headers[1].item(0), *headers, *columns)
