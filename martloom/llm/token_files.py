"""On-disk format for token ids: frequency ranks in Stream VByte encoding (Lemire, Kurz and Rupp, 2018).

Each id is replaced by its corpus-wide frequency rank, so common tokens get small values. A rank takes
one to four data bytes. Byte lengths are stored separately from the data, two bits each, in one control
byte per four ranks. The output folder contains:

- ``ranks/``: ``rank``, ``id`` and ``count`` of every id that occurs;
- ``tokens/shard=N/``: one row per document with ``doc_id``, ``start``, ``n_tokens``, ``control`` and
  ``data``, sorted by ``doc_id`` within and across shards. Each document is padded with rank 0 to
  a multiple of four so that it can be decoded independently.

Both byte streams are stored in uncompressed Parquet, so Spark can commit and split the files on any storage system.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    format_string,
    isnull,
    sha2,
    spark_partition_id,
    when,
)

from martloom.llm.corpus import select_unique_texts
from martloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from martloom.llm.tasks import Columns, in_phases, map_batches, map_partitions
from martloom.llm.tokenizer import ID, load_codec
from martloom.operators.skew import target_parallelism
from martloom.sources.scratch import materialize_to_parquet

_RANKS_SCHEMA = "rank long, id long, count long"
_POSITION_SCHEMA = "doc_id long, start long, n_tokens long"
_STREAMS_SCHEMA = "control binary, data binary"

# Lookup tables by control byte: the lengths of its four values, and which of their 16 little-endian bytes are stored.
_BYTE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASK = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def encode_streams(rows: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each row of 32-bit values as Stream VByte control bytes and data bytes."""
    padding = -rows.lengths % 4
    values = np.insert(
        rows.values.astype(ID, copy=False), np.repeat(rows.offsets[1:], padding), 0
    )
    codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = values.view(np.uint8).compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel()
    )
    offsets = lengths_to_offsets((rows.lengths + padding) // 4)
    return Ragged(control, offsets), Ragged(
        data, lengths_to_offsets(_BYTE_LENGTHS.sum(axis=1)[control])[offsets]
    )


def decode_streams(control: Ragged, data: Ragged, lengths: np.ndarray) -> Ragged:
    """Decode the output of ``encode_streams``, using one table lookup per control byte to place the data bytes."""
    unpacked = np.zeros(16 * len(control.values), np.uint8)
    unpacked[np.flatnonzero(_STORED_BYTE_MASK.take(control.values, axis=0))] = (
        data.values
    )
    padding_indices = concat_ranges(4 * control.offsets[:-1] + lengths, -lengths % 4)
    return Ragged(
        np.delete(unpacked.view(ID), padding_indices), lengths_to_offsets(lengths)
    )


def _tokenize_shard(
    tokenizer: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    token_offset = 0
    for batch in batches:
        ids = load_codec(tokenizer).encode(batch["text"], end_id)
        yield batch["doc_id"], token_offset + ids.offsets[
            :-1
        ], ids.lengths, ids.to_binary(), batch["shard"]
        token_offset += ids.offsets[-1]


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        updated_counts = np.bincount(
            Ragged.from_binary(batch["ids"], ID).values, minlength=len(counts)
        )
        updated_counts[: len(counts)] += counts
        counts = updated_counts
    yield np.flatnonzero(counts), counts[counts > 0]


def _compress(
    rank_of: np.ndarray, shard_starts: dict[int, int], batch: pa.RecordBatch
) -> Columns:
    ids = Ragged.from_binary(batch["ids"], ID)
    control, data = encode_streams(Ragged(rank_of.take(ids.values), ids.offsets))
    starts = batch["start"].to_numpy() + [
        shard_starts[shard] for shard in batch["shard"].to_pylist()
    ]
    return (
        batch["doc_id"],
        starts,
        batch["n_tokens"],
        control.to_binary(),
        data.to_binary(),
        batch["shard"],
    )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int
) -> None:
    """Tokenize the documents, append ``end_id`` to each and write them to a new ``folder``.

    Texts are shuffled and tokenized once. The driver collects only one count per token id and one per shard.

    Null or empty text produces only the end id. Rows are deduplicated by id, null ids sort last,
    and other columns are ignored. Empty input produces a folder that reads back as empty.
    """
    spark = docs.sparkSession
    sort_keys = [asc_nulls_last("doc_id"), when(isnull("doc_id"), sha2("text", 256))]
    with in_phases(spark):
        shards = (
            select_unique_texts(docs)
            .repartitionByRange(target_parallelism(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shards = shards.withColumn("shard", spark_partition_id())
        tokenize = partial(_tokenize_shard, tokenizer, end_id)
        encoded = materialize_to_parquet(
            map_partitions(
                shards, tokenize, f"{_POSITION_SCHEMA}, ids binary, shard int"
            )
        )

        counts = map_partitions(
            encoded.select("ids"), _count_ids, "id long, count long"
        )
        ranks = counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
        ranks = ranks.sort_by([("count", "descending"), ("id", "ascending")])
        ranks = ranks.add_column(0, "rank", [np.arange(len(ranks))])
        spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{folder}/ranks")
        ids = ranks["id"].to_numpy()
        rank_of = np.zeros(ids.max(initial=0) + 1, ID)
        rank_of[ids] = np.arange(len(ids))

        shard_sizes = dict(sorted(encoded.groupBy("shard").sum("n_tokens").collect()))
        shard_starts = dict(
            zip(shard_sizes, accumulate(shard_sizes.values(), initial=0), strict=False)
        )
        streams = map_batches(
            encoded,
            partial(_compress, rank_of, shard_starts),
            f"{_POSITION_SCHEMA}, {_STREAMS_SCHEMA}, shard int",
        )
        sorted_streams = streams.withColumn(
            "shard", format_string("%08d", "shard")
        ).sortWithinPartitions("shard", "start")
        sorted_streams.write.parquet(
            f"{folder}/tokens", partitionBy="shard", compression="none"
        )


def _decompress(id_of: np.ndarray, batch: pa.RecordBatch) -> Columns:
    control = Ragged.from_binary(batch["control"])
    data = Ragged.from_binary(batch["data"])
    ranks = decode_streams(control, data, batch["n_tokens"].to_numpy())
    ids = Ragged(id_of.take(ranks.values), ranks.offsets)
    return batch["doc_id"], batch["start"], batch["n_tokens"], ids.to_binary()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``."""
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    streams = spark.read.schema(f"{_POSITION_SCHEMA}, {_STREAMS_SCHEMA}").parquet(
        f"{folder}/tokens"
    )
    return map_batches(
        streams,
        partial(_decompress, ranks["id"].to_numpy().astype(ID)),
        f"{_POSITION_SCHEMA}, ids binary",
    )
