"""Encode text as token ids using a public vocabulary file for the ``tokenizers`` library.

Ids are serialised as ``bytes`` of little-endian unsigned 32-bit integers, the layout that trainers
memory-map. Spark can then slice, concatenate and hash them as plain binary values.
"""

import json
import os
import struct
from collections.abc import Callable
from pathlib import Path

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4
MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 64

Encoder = Callable[[bytes], bytes]

# Pipeline config of a tokenizer that lowercases and drops whitespace, as it appears in its JSON.
_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition (a few megabytes) to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def make_encoder(tokenizer_json: str) -> Encoder:
    """Return a function that encodes UTF-8 text as token ids, without adding special tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids, so each
    distinct word is encoded once and cached.
    """
    tokenizer = load_tokenizer(tokenizer_json)

    def encode(text: bytes) -> bytes:
        return pack_ids(tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    if not _is_word_level(json.loads(tokenizer_json)):
        return encode
    encode_word = _WordCache(tokenizer, encode).__getitem__
    return lambda text: b"".join(map(encode_word, text.split()))


def _is_word_level(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRE_TOKENIZERS
        and all(
            regex.fullmatch(r"<\S+", token["content"])
            for token in config["added_tokens"]
        )
    )


class _WordCache(dict):
    """Lazily populated cache of token ids by word.

    For a single word, the library spends most of its time tracking offsets through normalisation.
    A printable Latin-1 word without ``<`` is already in normal form and has no special tokens, so
    it is lowercased and split here, and only uncached pieces go to the library's BPE model.
    """

    def __init__(self, tokenizer: Tokenizer, encode: Encoder):
        self.encode = encode
        self.merge = tokenizer.model.tokenize
        self.is_plain = regex.compile(r"[!-;=-~¡-ÿ]+").fullmatch
        self.pieces_of = regex.compile(_PIECE_PATTERN).findall
        # Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
        unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        self.byte_letters = {
            byte: 0x100 + index for index, byte in enumerate(unprintable)
        }

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > _MAX_CACHED_WORD_BYTES:
            return self.encode(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        ids = self[word] = self._encode_word(word)
        return ids

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if not (word.isalpha() and word.islower()):
            if not self.is_plain(text):
                return self.encode(word)
            pieces = self.pieces_of(text.lower())
            if pieces != [text]:
                return b"".join([self[piece.encode()] for piece in pieces])
            text = word.decode("latin-1").translate(self.byte_letters)
        return pack_ids([token.id for token in self.merge(text)])
