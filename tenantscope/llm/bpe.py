"""Byte-pair encoding and decoding of whole texts.

The encoder finds every vocabulary token inside a word with one Aho-Corasick
pass, then walks the word taking the longest token at each position. A token
is accepted only if it is compatible with the one before it, that is, if the
merge list would never join parts of the two across their border. Where no
token fits, the walk steps back and tries a shorter one. The accepted sequence
is exactly what applying the merges in order gives, in time linear in the word.

Decoding copies token strings out of one buffer by an offset table.

Supported are BPE vocabularies in the JSON format of the ``tokenizers`` library
whose words never span white space and which name no decoder, so that a decoded
text is its token strings joined by single spaces. Others raise ``ValueError``.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# A word's last symbol differs from the same byte inside a word; shifting its
# code point keeps one character per symbol.
WORD_END_SHIFT = 0x1000
CACHED_WORDS = 300_000
LONGEST_CACHED = 64
# The library's own split pattern, for printable text below this character only:
# there Unicode normal forms change nothing and these classes mean the same.
PLAIN_BELOW = "\u0250"
PLAIN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w]|_)+")
DECODED_AT_ONCE = 1 << 16


def _byte_symbols() -> str:
    """The character that stands for each byte in vocabulary files: itself where it is printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


BYTE_SYMBOLS = _byte_symbols()


class BpeEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or not self._suffix or spec["decoder"] is not None:
            raise ValueError("only BPE vocabularies with word ends and without a decoder are supported")
        library = Tokenizer.from_str(vocabulary)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        split = next((s for s in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if s["type"] == "Split"), {})
        self._plain = split.get("pattern", {}).get("Regex") == PLAIN_PATTERN
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None

        ids = model["vocab"]
        self._length = [0] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self._length[i] = len(self._symbols(token))
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self._parts = {ids[a + b]: (ids[a], ids[b]) for a, b in merges}
        if len(self._parts) != len(merges):
            raise ValueError("a token is made by more than one merge")
        self._tokens = ahocorasick.Automaton()
        for token, i in ids.items():
            self._tokens.add_word(self._symbols(token), i)
        self._tokens.make_automaton()
        self._by_symbols = {self._symbols(t): i for t, i in ids.items()}
        self._symbols_of = {i: s for s, i in self._by_symbols.items()}
        self._shorter: dict[int, int | None] = {}
        self._compatible: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._chunks = _Chunks(self)

    def _symbols(self, token: str) -> str:
        if token.endswith(self._suffix) and len(token) > len(self._suffix):
            token = token[: -len(self._suffix)]
            return token[:-1] + chr(ord(token[-1]) + WORD_END_SHIFT)
        return token

    def encode(self, text: str) -> bytes:
        """The ids of a whole text. Words never span white space, so pieces between
        spaces are encoded on their own, and frequent ones are remembered."""
        return b"".join(map(self._chunks.__getitem__, text.replace("\n", " ").split(" ")))

    def encode_chunk(self, chunk: str) -> bytes:
        if self._plain and "<" not in chunk and chunk and max(chunk) < PLAIN_BELOW and chunk.isprintable():
            words = PLAIN_WORDS.findall(chunk.lower())
            if not chunk.isascii():
                words = [codecs.charmap_decode(w.encode(), "strict", BYTE_SYMBOLS)[0] for w in words]
            return b"".join(map(self._word, words))
        out = []
        for part in self._special_pattern.split(chunk) if self._special_pattern and "<" in chunk else (chunk,):
            if part in self._special:
                out.append(self._packed([self._special[part]]))
            elif part:
                out += [self._word(w) for w, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(part))]
        return b"".join(out)

    def _word(self, word: str) -> bytes:
        known = self._words.get(word)
        if known is None:
            known = self._packed(self.encode_word(word))
            if len(word) <= LONGEST_CACHED:
                if len(self._words) >= CACHED_WORDS:
                    self._words.clear()
                self._words[word] = known
        return known

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(self, word: str) -> list[int]:
        symbols = word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT)
        size, length, compatible = len(symbols), self._length, self._compatible
        longest = [0] * size
        for end, token in self._tokens.iter(symbols):  # a later end is a longer token
            longest[end + 1 - length[token]] = token
        out: list[int] = []
        given_up: set[int] = set()
        at, token = 0, longest[0]
        while True:
            end = at + length[token]
            if end not in given_up:
                fits = not out or compatible.get((out[-1], token))
                if fits or (fits is None and self.compatible(out[-1], token)):
                    out.append(token)
                    if end == size:
                        return out
                    at, token = end, longest[end]
                    continue
            shorter = self._next_shorter(token)
            if shorter is None:  # nothing fits here: give up this position and step back
                given_up.add(at)
                token = out.pop()
                at -= length[token]
            else:
                token = shorter

    def _next_shorter(self, token: int) -> int | None:
        if token not in self._shorter:
            s = self._symbols_of[token]
            self._shorter[token] = next((self._by_symbols[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in self._by_symbols), None)
        return self._shorter[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges, applied to the two tokens' joint text, leave exactly these two.

        A merge across the border happens if both its sides stand next to the
        border at its turn, before the merges that build up either token use them.
        Of equal merges the leftmost comes first.
        """
        known = self._compatible.get((left, right))
        if known is None:
            known = not any(
                r < used_left and r <= used_right
                for a, used_left in self._border(left, 1) for b, used_right in self._border(right, 0)
                if (r := self._rank.get((a, b))) is not None)
            if len(self._compatible) >= 10 * CACHED_WORDS:
                self._compatible.clear()
            self._compatible[left, right] = known
        return known

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts of a token that stand at one of its ends over time, each with the rank of the merge that uses it up."""
        out, used = [], float("inf")
        while True:
            out.append((token, used))
            parts = self._parts.get(token)
            if parts is None:
                return out
            used = self._rank[parts]
            token = parts[side]


class _Chunks(dict):
    """Encoded pieces of text between spaces, forgotten when they become too many."""

    def __init__(self, encoder: BpeEncoder):
        super().__init__()
        self._encoder = encoder

    def __missing__(self, chunk: str) -> bytes:
        ids = self._encoder.encode_chunk(chunk)
        if len(chunk) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[chunk] = ids
        return ids


class BpeDecoder:
    """Texts of token ids: one buffer of all token strings and where each starts."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        strings = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        pieces = [(strings.get(i, "") + " ").encode() for i in range(max(strings) + 1)]
        self._buffer = np.frombuffer(b"".join(pieces), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def decode(self, ids: bytes) -> bytes:
        """The token strings joined by spaces, in UTF-8."""
        tokens = np.frombuffer(ids, "<u4")
        out = []
        for first in range(0, len(tokens), DECODED_AT_ONCE):
            some = tokens[first:first + DECODED_AT_ONCE]
            starts = self._offsets[some]
            lengths = self._offsets[some + 1] - starts
            written = np.cumsum(lengths)
            out.append(self._buffer[np.arange(written[-1]) + np.repeat(starts - written + lengths, lengths)].tobytes())
        return b"".join(out)[:-1]


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> BpeEncoder:
    return BpeEncoder(vocabulary)


@lru_cache(maxsize=2)
def _decoder(vocabulary: str) -> BpeDecoder:
    return BpeDecoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a vocabulary file on the driver; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_column(df: DataFrame, text: Column, vocabulary: str) -> Column:
    """The ids of a text column as binary, four little-endian bytes a token; null gives no tokens.

    The vocabulary is sent to the executors once, so its file is needed on the driver only.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        return pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode(text)


def decode_column(df: DataFrame, ids: Column, vocabulary: str) -> Column:
    """The decoded text of a column of ids as ``encode_column`` returns them."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        decoder = _decoder(shared.value)
        return pa.array([decoder.decode(i.as_py() or b"") for i in batch], pa.binary()).cast(pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (binary), ``n_tokens`` and ``decoded_text``.

    Null and empty texts have no tokens. Columns of ``docs`` with one of these
    names are replaced; all other columns and every row, repeated ones included, stay.
    """
    encoded = docs.withColumn("token_ids", encode_column(docs, F.col(text_col), vocabulary))
    return (encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
            .withColumn("decoded_text", decode_column(docs, F.col("token_ids"), vocabulary)))
