"""BPE encoding with deduplication of text shared between documents, and BPE decoding.

Texts are split by content-defined chunking: a rolling hash picks boundaries that depend only on
nearby bytes, so duplicates and quoted passages produce the same chunks at any offset. Chunks are
counted across the corpus. A chunk shared by several documents is encoded once, by one of the tasks
that contain it, and its token ids are distributed to the others. A boundary can fall inside a word,
so the text around each boundary is retokenized, and the ids match those of the unchunked text.

The documents are scanned three times but never shuffled. Only hashes and ids are shuffled, one row
per chunk and task, and each task receives only the chunks of its own documents.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlens.llm.batches import (
    Converter,
    to_utf8_bytes,
    mix64,
    sizes_to_offsets,
    iter_text_slices,
    text_udf,
)
from spendlens.llm.task_files import write_task_rows, read_task_rows, get_partition_id
from spendlens.llm.tokens import (
    ID_BYTES,
    Encoder,
    load_tokenizer,
    make_encoder,
    broadcast_tokenizer,
)
from spendlens.storage.lookup import apply_bloom_filter, join_salted
from spendlens.storage.scratch import materialize, scoped_scratch_path, scratch_scope

MIN_CHUNK_BYTES = 64
MEAN_CHUNK_BYTES = 256
_INITIAL_REPAIR_RADIUS = 6


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens``, ``token_ids`` and ``reused_bytes``.

    ``decode`` adds the ``text`` of ``decode_documents`` without a second Python process per task.
    The input should be materialized. If its partitioning changes between scans, fewer chunks are
    reused, but the token ids are the same.

    Null or empty text produces no tokens. Duplicate rows and rows with a null id are encoded
    normally. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    shared_chunks_path = _encode_shared_chunks(docs, tokenizer_bc)
    fields = {"token_ids": "binary", "reused_bytes": "bigint"}
    if decode:
        fields["text"] = "string"

    def make_converter():
        encode = make_encoder(tokenizer_bc.value)
        chunk_cache = {}
        decoders = [_make_decoder(tokenizer_bc.value)] if decode else []
        for table in read_task_rows(shared_chunks_path):
            chunk_cache.update(zip(table["key"].to_pylist(), table["ids"].to_pylist()))

        def encode_texts(texts: pa.Array) -> pa.Array:
            results = (
                _encode_chunked(text, bounds, chunk_cache, encode)
                for text, bounds in find_chunk_boundaries(texts)
            )
            rows, reused_bytes = zip(*results)
            ids = pa.array(rows, pa.binary())
            columns = [
                ids,
                pa.array(reused_bytes),
                *(decoder(ids) for decoder in decoders),
            ]
            return pa.StructArray.from_arrays(columns, list(fields))

        return encode_texts

    encoding = text_udf(make_converter, ", ".join(map(" ".join, fields.items())))(
        "text"
    )
    encoded = docs.select("doc_id", encoding.alias("encoding")).select(
        "doc_id", "encoding.*"
    )
    return encoded.selectExpr(
        "doc_id", f"length(token_ids) DIV {ID_BYTES} AS n_tokens", *fields
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing one.

    Special tokens are kept, out-of-vocabulary ids are skipped, and null decodes to an empty string.
    """
    tokenizer_bc = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    decode_udf = text_udf(lambda: _make_decoder(tokenizer_bc.value), "string")
    return encoded.withColumn("text", decode_udf("token_ids"))


def find_chunk_boundaries(texts: pa.Array) -> Iterator[tuple[bytes, list[int]]]:
    """Yield each text with its chunk boundaries: 0, then the end byte offset of each chunk.

    A boundary follows a byte where the gear hash of the last 32 bytes is below a threshold. It
    never splits a UTF-8 character. A chunk must also contain a space, because a retokenization
    window could not otherwise end inside it.
    """
    rows = to_utf8_bytes(texts)
    data = np.frombuffer(b"".join(rows), np.uint8)
    hashes = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32).take(data)
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << width
    candidates = (
        np.flatnonzero(hashes[:-1] < 2**32 // (MEAN_CHUNK_BYTES - MIN_CHUNK_BYTES)) + 1
    )
    candidates = candidates[data[candidates] & 0xC0 != 0x80]
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    for text, start, (first, last) in zip(
        rows, offsets, pairwise(np.searchsorted(candidates, offsets))
    ):
        bounds, search_start = [0], 0
        for candidate in (candidates[first:last] - start).tolist():
            if candidate - bounds[-1] >= MIN_CHUNK_BYTES:
                if text.find(b" ", search_start, candidate) >= 0:
                    bounds.append(candidate)
                search_start = candidate
        yield text, [*bounds, len(text)]


def retokenize_boundary(
    ids: bytearray,
    chunk_ids: bytes,
    text: bytes,
    boundary: int,
    end: int,
    encode: Encoder,
) -> None:
    """Extend the ``ids`` of ``text[:boundary]`` in place to cover ``text[:end]``.

    ``chunk_ids`` is the encoding of ``text[boundary:end]``. A space-delimited window around the
    boundary is re-encoded. The window grows until each half encodes to the existing ids on its side
    and its outermost tokens are unchanged. It then contains every token affected by the split.
    """
    radius = _INITIAL_REPAIR_RADIUS
    while True:
        left = max(text.rfind(b" ", 0, max(boundary - radius, 0)), 0)
        right = text.find(b" ", boundary + radius, end)
        right = end if right < 0 else right
        left_ids = encode(text[left:boundary])
        right_ids = encode(text[boundary:right])
        window_ids = encode(text[left:right])
        if (
            ids.endswith(left_ids)
            and chunk_ids.startswith(right_ids)
            and (left == 0 or window_ids[:ID_BYTES] == left_ids[:ID_BYTES])
            and (right == end or window_ids[-ID_BYTES:] == right_ids[-ID_BYTES:])
        ):
            ids[len(ids) - len(left_ids) :] = window_ids + chunk_ids[len(right_ids) :]
            return
        if (left, right) == (0, end):
            raise ValueError("The tokenizer gives different ids for the same text")
        radius *= 2


def _make_decoder(tokenizer_definition: str) -> Converter:
    """Build a batch decoder. If the tokenizer has no decoder, Arrow space-joins tokens in bulk."""
    tokenizer = load_tokenizer(tokenizer_definition)
    id_count = max(tokenizer.get_vocab().values()) + 1
    vocab = pa.array([*map(tokenizer.id_to_token, range(id_count)), None], pa.string())

    def decode_with_tokenizer(rows: pa.Array) -> pa.Array:
        ids = (np.frombuffer(row, "<u4").tolist() for row in to_utf8_bytes(rows))
        return pa.array(
            [tokenizer.decode(row_ids, skip_special_tokens=False) for row_ids in ids]
        )

    def decode_with_arrow(rows: pa.Array) -> pa.Array:
        ids = np.frombuffer(b"".join(to_utf8_bytes(rows)), "<u4")
        tokens = vocab.take(np.minimum(ids, id_count))
        if tokens.null_count:
            return decode_with_tokenizer(rows)
        offsets = sizes_to_offsets(pc.binary_length(rows).to_numpy() // ID_BYTES)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), " "
        )

    return decode_with_arrow if tokenizer.decoder is None else decode_with_tokenizer


def _encode_chunked(
    text: bytes, bounds: list[int], chunk_cache: dict[bytes, bytes], encode: Encoder
) -> tuple[bytes, int]:
    ids, reused_bytes = bytearray(), 0
    for start, end in pairwise(bounds):
        chunk = text[start:end]
        chunk_ids = chunk_cache.get(xxhash.xxh3_128_digest(chunk))
        if chunk_ids is None:
            chunk_ids = encode(chunk)
        else:
            reused_bytes += len(chunk)
        if start:
            retokenize_boundary(ids, chunk_ids, text, start, end, encode)
        else:
            ids += chunk_ids
    return bytes(ids), reused_bytes


def _iter_distinct_chunks(batch: pa.RecordBatch) -> Iterator[dict[int, bytes]]:
    """Yield each text's distinct chunks by 63-bit hash. A collision only causes a cache miss."""
    for texts in iter_text_slices(batch["text"]):
        for text, bounds in find_chunk_boundaries(texts):
            chunks = [text[start:end] for start, end in pairwise(bounds) if start < end]
            yield {xxhash.xxh3_64_intdigest(chunk) >> 1: chunk for chunk in chunks}


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the ``documents`` containing each ``chunk`` per batch, tagged with the ``task`` id."""
    for batch in batches:
        hashes = np.fromiter(
            chain.from_iterable(_iter_distinct_chunks(batch)), np.int64
        )
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        task_ids = np.full(len(unique_hashes), get_partition_id())
        yield pa.record_batch(
            {"chunk": unique_hashes, "documents": counts, "task": task_ids}
        )


def _encode_shared_chunks(docs: DataFrame, tokenizer_bc: Broadcast) -> str:
    """Write the ``ids`` of each task's shared chunks, with their 128-bit hash as ``key``."""
    spark = docs.sparkSession
    output_path = scoped_scratch_path(spark, "shared-chunks")

    def encode_assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = {
            h
            for table in read_task_rows(assignments_path)
            for h in table["chunk"].to_pylist()
        }
        encode = make_encoder(tokenizer_bc.value)
        for batch in batches:
            matched = {}
            for chunks in _iter_distinct_chunks(batch) if pending else ():
                matched |= {h: chunks[h] for h in pending.intersection(chunks)}
            pending.difference_update(matched)
            keys = pa.array(map(xxhash.xxh3_128_digest, matched.values()), pa.binary())
            ids = pa.array(map(encode, matched.values()), pa.binary())
            yield pa.record_batch(
                {"chunk": pa.array([*matched], "int64"), "key": keys, "ids": ids}
            )

    with scratch_scope(spark):
        chunk_counts = materialize(
            docs.mapInArrow(_count_chunks, "chunk long, documents long, task long")
        )
        shared_chunks = materialize(
            chunk_counts.groupBy("chunk")
            .agg(
                expr("sum(documents) AS documents"),
                expr("count(*) AS line_count"),
                expr("min_by(task, xxhash64(chunk, task)) AS task"),
            )
            .filter("documents > 1")
        )
        assignments_path = write_task_rows(
            shared_chunks.select("task", "chunk"), scoped_scratch_path(spark, "chunks")
        )
        encoded = docs.mapInArrow(encode_assigned, "chunk long, key binary, ids binary")
        task_chunks = (
            apply_bloom_filter(chunk_counts, shared_chunks.select("chunk"))
            .select("task", "chunk")
            .distinct()
        )
        task_encodings = join_salted(task_chunks, encoded, ["chunk"], shared_chunks)
        return write_task_rows(task_encodings.select("task", "key", "ids"), output_path)
