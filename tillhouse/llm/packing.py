"""Pack tokenized documents into few fixed-length training sequences, splitting only documents that are too long."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from tillhouse.llm.bin_completion import BinCompletion
from tillhouse.llm.bpe import BATCH_BYTES, Encoder, read_tokenizer
from tillhouse.llm.frames import (
    hash_partition_id,
    text_or_empty,
    limit_arrow_batch_size,
)
from tillhouse.llm.repeats import salt_repeated_rows
from tillhouse.llm.words import slice_texts

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
    pieces_per_lot: int = 10_000,
    steps_per_piece: int = 2,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``eos_id``. Documents longer than a sequence are split into
    full-length pieces, of which only the first may be shorter. Output columns: ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and
    ``offset`` (token offset in the sequence, where pieces are contiguous from 0).

    First pieces are hash-partitioned into buckets of about ``pieces_per_lot``, each with a representative length
    distribution, and each bucket is packed by bin completion in one task. The remaining pieces are full-length and go
    to separate buckets. This is the only shuffle of the token ids. ``steps_per_piece`` bounds the search.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null id are packed normally, and
    are salted across buckets when numerous. Pieces of equal length are assigned in id order, so the result doesn't
    depend on partitioning. Other columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs)
    tokenizer_definition = read_tokenizer(tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    n_documents = texts.count()
    # A token takes at least one byte, so this is an upper bound on the number of pieces.
    texts, max_pieces = salt_repeated_rows(
        texts, F.floor(F.octet_length("text") / capacity) + 1, pieces_per_lot
    )
    n_first_buckets = n_documents // pieces_per_lot + 1
    n_buckets = n_first_buckets + (max_pieces - n_documents) // pieces_per_lot + 1

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        for batch in batches:
            row_offset = 0
            for text_slice in slice_texts(batch["text"], BATCH_BYTES):
                yield _pieces(
                    batch.slice(row_offset, len(text_slice)),
                    encoder.encode(text_slice),
                    capacity,
                    eos_id,
                )
                row_offset += len(text_slice)

    def pack_bucket(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        sequence, offset = _places(pieces, capacity, steps_per_piece)
        packed = pieces.drop_columns("lot").append_column(
            "sequence_id", pa.array(sequence * n_buckets + key[0].as_py())
        )
        return packed.append_column("offset", pa.array(offset))

    hash_cols = ("doc_id", "piece", "ids", "copy")
    full_piece_bucket = n_first_buckets + hash_partition_id(
        n_buckets - n_first_buckets, *hash_cols
    )
    bucket = F.when(
        F.col("piece") == 0, hash_partition_id(n_first_buckets, *hash_cols)
    ).otherwise(full_piece_bucket)
    pieces = (
        texts.mapInArrow(tokenize_and_split, f"{_PIECES_SCHEMA}, copy long")
        .withColumn("lot", bucket)
        .drop("copy")
    )
    return pieces.groupBy("lot").applyInArrow(
        pack_bucket, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def _pieces(
    batch: pa.RecordBatch, ids: Ragged, capacity: int, eos_id: int
) -> pa.RecordBatch:
    piece_counts = ids.sizes // capacity + 1
    doc_index = np.repeat(np.arange(len(ids)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    first_length = (ids.sizes % capacity + 1)[doc_index]
    length = np.where(piece_index == 0, first_length, capacity)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": first_length + piece_index * capacity - length,
            "length": length,
            "ids": Ragged(
                np.insert(ids.values, ids.offsets[1:], eos_id), sizes_to_offsets(length)
            ).to_binary(),
            "copy": batch["copy"].take(doc_index),
        }
    )


def _places(
    pieces: pa.Table, capacity: int, steps_per_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index within the bucket and its offset within that sequence."""
    lengths = pieces["length"].to_numpy()
    short_lengths = lengths[lengths < capacity]
    bins = BinCompletion(
        short_lengths, capacity, steps_per_piece * (len(short_lengths) + capacity)
    ).solve()
    bins += [(capacity,)] * (len(lengths) - len(short_lengths))
    slots = Ragged(
        np.array([length for items in bins for length in items]),
        sizes_to_offsets([len(items) for items in bins]),
    )
    starts = sizes_to_offsets(slots.values)
    sequences = slots.owners()

    sort_order = pc.sort_indices(
        pieces, [(name, "ascending") for name in ("length", "doc_id", "piece", "ids")]
    )
    slot_index = np.empty(len(lengths), np.int64)
    slot_index[sort_order.to_numpy()] = np.argsort(slots.values, kind="stable")
    return (
        sequences[slot_index],
        starts[slot_index] - starts[slots.offsets[sequences[slot_index]]],
    )
