"""Pack tokenized documents into as few fixed-length training sequences as possible.

A document is split only if it exceeds the sequence length. The pieces are randomly partitioned into
shards of bounded size, so each shard follows the corpus length distribution regardless of source.
Each shard is then packed using bin completion. Sharding adds less than one sequence per shard.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from spendlens.llm.batches import to_utf8_bytes, sizes_to_offsets, text_udf
from spendlens.llm.bin_completion import complete_bins
from spendlens.llm.tokens import ID_BYTES, make_encoder, pack_ids, broadcast_tokenizer
from spendlens.storage.scratch import materialize

SEQUENCE_TOKENS = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset), ``length`` and
    ``token_ids``. A null or empty text yields one piece containing only the EOS token. Duplicate
    rows and rows with a null id are chunked normally. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    chunk_bytes = capacity * ID_BYTES
    packed_eos = pack_ids([eos_id])

    def make_chunker():
        encode = make_encoder(tokenizer_broadcast.value)

        def chunk_text(text: bytes) -> list[bytes]:
            ids = encode(text) + packed_eos
            return [
                ids[start : start + chunk_bytes]
                for start in range(0, len(ids), chunk_bytes)
            ]

        return lambda texts: pa.array(
            list(map(chunk_text, to_utf8_bytes(texts))), pa.list_(pa.binary())
        )

    return (
        docs.select(
            "doc_id", text_udf(make_chunker, "array<binary>")("text").alias("pieces")
        )
        .selectExpr("doc_id", "posexplode(pieces) AS (piece, token_ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(token_ids) DIV {ID_BYTES} AS length",
            "token_ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = 20_000,
    completions_per_piece: int = 20,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, with no gaps.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Other columns pass through,
    except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are
    treated as separate pieces.

    Each task handles about ``shard_pieces`` rows. The search evaluates up to
    ``completions_per_piece`` bin completions per row and never produces more sequences than
    best-fit decreasing.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id = monotonically_increasing_id().alias("serial")
    indexed_pieces = materialize(pieces.select(struct("*").alias("piece"), row_id))
    invalid_count_expr = (
        f"count_if(NOT nvl(piece.length BETWEEN 1 AND {capacity}, false))"
    )
    n_pieces, n_invalid = indexed_pieces.selectExpr(
        "count(*)", invalid_count_expr
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 1 to {capacity}"
        )
    n_shards = max(math.ceil(n_pieces / shard_pieces), 1)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(shard.sort_by("serial")["piece"])
        bin_ids, offsets = _place(
            rows["length"].to_numpy(), capacity, completions_per_piece
        )
        sequence_ids = pa.array(bin_ids * n_shards + key[0].as_py())
        return rows.append_column("sequence_id", sequence_ids).append_column(
            "offset", [offsets]
        )

    schema = StructType(list(pieces.schema.toNullable())).add("sequence_id", "long")
    return (
        indexed_pieces.withColumn("shard", pmod(xxhash64("serial"), lit(n_shards)))
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema.add("offset", "long"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and ``offsets``.

    The offsets mark where attention masks and position ids reset. No padding is added.
    """
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _place(
    lengths: np.ndarray, capacity: int, completions_per_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and offset. Equal-length pieces fill their slots in input order."""
    bins = complete_bins(
        Counter(lengths.tolist()),
        capacity,
        completions_per_piece * max(len(lengths), 1000),
    )
    slots_per_bin = np.array([len(slots) for slots in bins])
    slot_lengths = np.array([length for slots in bins for length in slots])
    slot_bins = np.repeat(np.arange(len(bins)), slots_per_bin)
    starts = sizes_to_offsets(slot_lengths)
    slot_offsets = starts[:-1] - starts[sizes_to_offsets(slots_per_bin)[slot_bins]]
    piece_to_slot = np.empty(len(lengths), np.int64)
    piece_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return slot_bins[piece_to_slot], slot_offsets[piece_to_slot]
