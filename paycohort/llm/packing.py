"""Mixture-controlled sequence packing: deficit round-robin over source queues, split into full windows.

Each round credits every source's queue with its share of a window. The queue emits as many whole tokens
as its credit covers and carries the remainder over as its deficit. The token count emitted after any
number of rounds has a closed form, so each partition computes the deficits for its own documents without
waiting for earlier partitions, and output positions are assigned without shuffling tokens.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paycohort.llm.batches import explode_indices, runs
from paycohort.llm.corpus import Weights, collect_source_sizes, resolve_weights
from paycohort.llm.tokens import TokenEncoder, get_default_tokenizer_path
from paycohort.operators.skew import broadcast_if_small
from paycohort.runtime import materialise

WINDOW_SIZE = 1024
# Encode in large batches to take advantage of repeated words.
ENCODE_BATCH_BYTES = 32 << 20
SPLIT_BATCH_BYTES = 1 << 20

_QUEUED_SCHEMA = "doc_id long, source string, part int, queued_before long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, source string, queue_start long, doc_tokens long, "
    "start long, length long, sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    window: int = WINDOW_SIZE,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    min_turn: int = 8,
) -> DataFrame:
    """Tokenize and split documents (`doc_id`, `source`, `text`) into segments that fill windows by source proportion.

    Each row is a segment: `length` token ids from position `start` of the document's `doc_tokens`, placed
    at `offset` in window `sequence_id`. `ids` stores them as little-endian unsigned 32-bit integers. Every
    token belongs to exactly one segment, and every window except the last is full.

    Without `weights`, each source is weighted by its token count, so all queues are exhausted together.
    With `weights`, an exhausted queue's share is redistributed to the other sources. A source whose share
    of a window is under `min_turn` tokens accumulates its deficit until it can emit that many. Documents
    are queued in input order, each at offset `queue_start`, so randomise their order beforehand.

    Each document's tokens end with `end_id`, which is the only token of a null or empty text. Long texts
    span multiple windows. Null is treated as a separate source and as a valid id. Rows are not
    deduplicated, other columns are ignored, and empty input produces no segments.
    """
    encoder = TokenEncoder(tokenizer_file or get_default_tokenizer_path(), end_id)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), "text"
    )
    encoded = materialise(
        texts.mapInArrow(partial(_encode_partition, encoder=encoder), _QUEUED_SCHEMA)
    )

    # One row per source and partition, regardless of the number of documents.
    partition_totals = materialise(
        encoded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    )
    sizes = collect_source_sizes(partition_totals, "tokens")
    source_weights = (
        list(sizes.values())
        if weights is None
        else resolve_weights(list(sizes), weights)
    )
    if not all(source_weights):
        raise ValueError(
            "every document is packed, so every source needs a positive weight"
        )
    schedule = RoundRobinScheduler.of(
        list(sizes.values()), source_weights, window, min_turn
    )

    join_key = F.struct("source", "part").alias("stretch")
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("part")
    ) - F.col("tokens")
    partition_offsets = broadcast_if_small(
        partition_totals.select(join_key, preceding_tokens.alias("part_start")),
        partition_totals.count(),
    )
    queue_start = (F.col("part_start") + F.col("queued_before")).alias("queue_start")
    with_offsets = encoded.select("*", join_key).join(partition_offsets, "stretch")
    split_docs = partial(
        _split_documents, schedule=schedule, sources=list(sizes), window=window
    )
    return with_offsets.select(
        "doc_id", "source", queue_start, "doc_tokens", "ids"
    ).mapInArrow(split_docs, _PIECES_SCHEMA)


def assemble_sequences(
    segments: DataFrame, *, window: int = WINDOW_SIZE, pad_id: int = 0
) -> DataFrame:
    """Assemble `pack_documents` output into one row per window: `ids`, unpadded `n_tokens` and segment `offsets`.

    A short window is padded to full length, unless its length is a power of two.
    """
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.rpad(ids, length * 4, F.lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


@dataclass(frozen=True)
class RoundRobinScheduler:
    """Deficit round-robin: queue q has `sizes[q]` tokens and gets a turn of `quanta[q]` credit every `periods[q]` rounds."""

    sizes: np.ndarray
    quanta: np.ndarray
    periods: np.ndarray

    @classmethod
    def of(
        cls, sizes: Sequence[int], weights: Sequence[float], window: int, min_turn: int
    ) -> RoundRobinScheduler:
        credit_per_round = np.array([window * weight for weight in weights], float) / (
            sum(weights) or 1
        )
        periods = np.ceil(max(min_turn, 1) / credit_per_round).astype(np.int64)
        return cls(np.array(sizes, np.int64), credit_per_round * periods, periods)

    def sent(self, queue: np.ndarray | int, turns: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after `turns` turns. The fractional remainder is its deficit."""
        return np.minimum(turns * self.quanta[queue], self.sizes[queue]).astype(
            np.int64
        )

    def sent_before(self, queue: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Return the total number of tokens emitted by all queues before `queue` starts the given `turn`."""
        rounds = (turn + 1) * self.periods[queue] - 1
        return sum(
            self.sent(other, (rounds + (other < queue)) // period)
            for other, period in enumerate(self.periods)
        )

    def serve(
        self, queue: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split queue ranges at turn boundaries, returning each segment's range index, output position and length."""
        # Include an extra turn at each end to allow for rounding error in the division.
        first_turn = np.maximum((start / self.quanta[queue]).astype(np.int64) - 1, 0)
        range_index, turn_offset = explode_indices(
            (end / self.quanta[queue]).astype(np.int64) + 2 - first_turn
        )
        queue = queue[range_index]
        turn = first_turn[range_index] + turn_offset
        turn_start = self.sent(queue, turn)
        low = np.maximum(turn_start, start[range_index])
        high = np.minimum(self.sent(queue, turn + 1), end[range_index])
        nonempty = low < high
        return (
            range_index[nonempty],
            self.sent_before(queue[nonempty], turn[nonempty])
            + (low - turn_start)[nonempty],
            (high - low)[nonempty],
        )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into evenly sized slices with about `target_bytes` bytes of `column`."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        n_slices = round(cumulative_bytes[-1] / target_bytes) or 1
        yield from (
            batch[run]
            for run in runs(cumulative_bytes * n_slices // (cumulative_bytes[-1] + 1))
        )


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _encode_partition(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition, keeping a running token count for each source."""
    # Disable tokenizer parallelism by default, as Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    token_counts = Counter()
    partition_id = TaskContext.get().partitionId()
    for docs in _slice_batches(batches, "text", ENCODE_BATCH_BYTES):
        ids, offsets = encoder.encode(docs["text"])
        lengths = np.diff(offsets).tolist()
        preceding_tokens = []
        for source, length in zip(docs["source"].to_pylist(), lengths, strict=True):
            preceding_tokens.append(token_counts[source])
            token_counts[source] += length
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "source": docs["source"],
                "part": np.full(len(docs), partition_id, np.int32),
                "queued_before": preceding_tokens,
                "doc_tokens": lengths,
                "ids": _to_binary_array(ids, offsets),
            }
        )


def _split_documents(
    batches: Iterable[pa.RecordBatch],
    schedule: RoundRobinScheduler,
    sources: Sequence[str | None],
    window: int,
) -> Iterator[pa.RecordBatch]:
    queue_by_source = {source: queue for queue, source in enumerate(sources)}
    for docs in _slice_batches(batches, "ids", SPLIT_BATCH_BYTES):
        queue = np.array(
            [queue_by_source[source] for source in docs["source"].to_pylist()]
        )
        queue_start = docs["queue_start"].to_numpy()
        doc_tokens = docs["doc_tokens"].to_numpy()
        doc_index, position, length = schedule.serve(
            queue, queue_start, queue_start + doc_tokens
        )

        # Split turns that cross a window boundary, continuing in the next window.
        turn, window_step = explode_indices(
            (position + length - 1) // window - position // window + 1
        )
        doc_index, sequence_id = doc_index[turn], position[turn] // window + window_step
        segment_start = np.maximum(position[turn], sequence_id * window)
        length = (
            np.minimum((position + length)[turn], (sequence_id + 1) * window)
            - segment_start
        )

        # Segments follow the documents' token order, so they can be represented as offsets into a single buffer.
        token_bytes = b"".join(docs["ids"].to_pylist())
        offsets = np.r_[0, np.cumsum(length)]
        ids = np.frombuffer(token_bytes, f"<u{len(token_bytes) // offsets[-1]}").astype(
            "<u4"
        )
        yield pa.record_batch(
            {
                **{
                    name: docs[name].take(doc_index)
                    for name in ("doc_id", "source", "queue_start", "doc_tokens")
                },
                "start": offsets[:-1] - (np.cumsum(doc_tokens) - doc_tokens)[doc_index],
                "length": length,
                "sequence_id": sequence_id,
                "offset": segment_start % window,
                "ids": _to_binary_array(ids, offsets),
            }
        )
