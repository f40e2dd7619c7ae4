"""Pack documents into training sequences of several context sizes, grouped into load-balanced steps.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the smallest tier it
fits in. Tiers are packed from longest to shortest, and leftover space in a window is filled from shorter tiers.
Each tier's sequences are then grouped into steps of similar attention cost to avoid straggler devices.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, pmod, when, xxhash64

from martloom.llm.corpus import shard_count, select_unique_texts
from martloom.llm.ragged import Ragged
from martloom.llm.tasks import Columns, map_groups
from martloom.llm.tokenizer import ID, load_codec

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, tier long, step_id long"
)
# Sequence and step ids hold the shard number in the upper bits and a per-shard counter in the lower bits.
_SHARD_SHIFT = 32


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids. Pieces sort by length."""

    length: int
    document: int
    start: int


def _split_pieces(max_length: int, pieces: Sequence[Piece]) -> list[Piece]:
    return sorted(
        Piece(min(max_length, length - offset), document, start + offset)
        for length, document, start in pieces
        for offset in range(0, length, max_length)
    )


def _fill_window(pool: list[Piece], window_size: int) -> list[Piece]:
    """Greedily fill a window with the longest pieces that fit. If none fits, split the shortest to fill the rest."""
    window, remaining = [], window_size
    while remaining and pool:
        piece = pool.pop(max(0, bisect_left(pool, (remaining + 1,)) - 1))
        if piece.length > remaining:
            insort(
                pool,
                Piece(
                    piece.length - remaining, piece.document, piece.start + remaining
                ),
            )
            piece = piece._replace(length=remaining)
        window.append(piece)
        remaining -= piece.length
    return window


def attention_cost(window: Sequence[Piece]) -> int:
    """Return the sum of squared piece lengths, since attention does not cross piece boundaries."""
    return sum(piece.length**2 for piece in window)


def plan_steps(
    lengths: Sequence[int], tiers: Sequence[int], step_size: int
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield the tier and windows of each training step for documents of the given lengths.

    Every window except the last is full. A tier is packed while it has documents assigned to it or an
    incomplete step. Leftover tokens that cannot fill another window are split for the next smaller tier.
    """
    pool = [Piece(length, document, 0) for document, length in enumerate(lengths)]
    tokens_left = sum(lengths)
    tier_sizes = sorted(set(tiers), reverse=True)
    for size, next_size in zip(tier_sizes, [*tier_sizes[1:], 0], strict=True):
        pool, windows = _split_pieces(size, pool), []
        while tokens_left >= (size if next_size else 1) and (
            pool[-1].length > next_size or len(windows) % step_size
        ):
            windows.append(_fill_window(pool, size))
            tokens_left -= size
        windows.sort(key=attention_cost, reverse=True)
        for step_start in range(0, len(windows), step_size):
            yield size, windows[step_start : step_start + step_size]


def _pack_shard(
    tokenizer: str,
    end_id: int,
    tiers: Sequence[int],
    step_size: int,
    shard: pa.RecordBatch,
) -> Columns:
    # Input order is nondeterministic, so sort to make task retries produce the same sequences.
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    token_ids = load_codec(tokenizer).encode(shard["text"], end_id)
    sequence_id = first_id = shard["shard"][0].as_py() << _SHARD_SHIFT
    rows, piece_tokens = [], []
    for step_id, (tier, windows) in enumerate(
        plan_steps(token_ids.lengths.tolist(), tiers, step_size), first_id
    ):
        for window in windows:
            offset = 0
            for length, document, start in window:
                rows.append(
                    (document, start, length, sequence_id, offset, tier, step_id)
                )
                piece_tokens.append(token_ids[document][start : start + length])
                offset += length
            sequence_id += 1
    documents, starts, lengths, *placement_columns = np.array(rows, np.int64).T
    pieces = Ragged.of(piece_tokens, ID).to_binary()
    return (
        shard["doc_id"].take(documents),
        starts,
        lengths,
        pieces,
        token_ids.lengths[documents],
        *placement_columns,
    )


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048, 4096),
    step_size: int = 8,
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each and pack them into sequences. Returns one row per piece.

    A piece holds ``length`` token ``ids`` beginning at ``start`` in document ``doc_id``, which has ``doc_tokens``
    tokens in total. It is placed at ``offset`` in ``sequence_id``, whose context size is ``tier``. A ``step_id``
    groups ``step_size`` sequences of one tier, or fewer if the shard runs out of tokens. Every token belongs
    to exactly one piece.

    Documents are hash-partitioned into shards of about ``shard_bytes``, which also mixes sources. This is the
    only shuffle, and each shard produces at most one partially filled sequence.

    A null or empty text yields only ``end_id``, and a text longer than the largest tier is split. Rows are
    deduplicated by id, rows with a null id are packed too, and other columns are ignored.
    """
    if not tiers or min(*tiers, step_size) < 1:
        raise ValueError("Packing needs at least one tier, and positive sizes")
    texts = select_unique_texts(docs)
    doc_hash = xxhash64("doc_id", when(isnull("doc_id"), col("text")))
    sharded = texts.withColumn(
        "shard", pmod(doc_hash, lit(shard_count(texts, shard_bytes)))
    )
    return map_groups(
        sharded,
        ["shard"],
        partial(_pack_shard, tokenizer, end_id, tiers, step_size),
        _PIECES_SCHEMA,
    )
