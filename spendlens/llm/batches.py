"""Executor-side text utilities: size-bounded slicing, word tokenization and 64-bit hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1024**2

Converter = Callable[[pa.Array], pa.Array]


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_bytes`` without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        end = int(
            np.searchsorted(end_offsets, end_offsets[start] + max_bytes, side="right")
        )
        yield texts[start:end]
        start = end


def text_udf(
    converter_factory: Callable[[], Converter],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over one text column, with working memory proportional to ``max_bytes``.

    ``converter_factory`` runs once per task and returns the function applied to each slice. The UDF
    is marked nondeterministic only so that a filter on its result does not evaluate it twice.
    """

    def convert_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = converter_factory()
        for batch in batches:
            yield from map(convert, iter_text_slices(batch, max_bytes))

    return arrow_udf(convert_texts, return_type).asNondeterministic()


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to UTF-8 ``bytes`` objects."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(texts)), np.uint64, len(texts)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    sums[nonempty_indices] = np.add.reduceat(values, offsets[nonempty_indices])
    return sums


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch of texts. Text i has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset in ``codes`` of each text with at least one word."""
        return self.offsets[:-1][self.counts > 0]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)
