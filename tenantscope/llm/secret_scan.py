"""Secrets left in texts: credentials given by name, access keys, hexadecimal keys and checksummed tokens.

Every text is read once by an Aho-Corasick automaton of keywords. Regular
expressions are tried only at the places where a keyword starts, anchored there, so
texts without one cost no matching. Tokens that carry a checksum are kept only if it
is right, which tells real ones from look-alikes.

A hexadecimal key has no keyword of its own: its keywords are all runs of
``HEX_GRAM`` such digits, of which every key holds one at its very start.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable
from functools import cache
from itertools import product
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.llm.text import whole_text

HEX_GRAM = 4
BASE62 = digits + ascii_uppercase + ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
WALLET_BYTES = 82  # a serialised extended private key with its checksum

SECRETS = "array<struct<kind:string,start:int,end:int>>"
ARROW_SECRETS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def crc_token(match: re.Match) -> bool:
    """Whether the last six of a token's characters are the CRC-32 of those before them, in base 62."""
    body, check = match[1][:-6], match[1][-6:]
    value = 0
    for c in check:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


def base58_key(match: re.Match) -> bool:
    """Whether the last four bytes of a base-58 key are the start of the double SHA-256 of the others."""
    value = 0
    for c in match[0]:
        value = value * 58 + BASE58.index(c)
    if value.bit_length() > 8 * WALLET_BYTES:
        return False
    raw = value.to_bytes(WALLET_BYTES, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


class Rule(NamedTuple):
    keywords: tuple[str, ...]  # in lower case; every match starts with one
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


RULES = {
    "assign": Rule(("password", "passwd", "secret", "token", "api_key", "apikey"),
                   re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
                   lambda m: len(m[2]) >= 6),
    "access": Rule(("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": Rule((), re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    "github": Rule(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([A-Za-z0-9]{36})"), crc_token),
    "npm": Rule(("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})"), crc_token),
    "wallet": Rule(("xprv",), re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}"), base58_key),
}
PLAIN = ("assign", "access", "hex")  # kinds without a checksum
ORDER = {kind: i for i, kind in enumerate(RULES)}
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@cache
def keywords() -> ahocorasick.Automaton:
    """All keywords with their kind and length; built once a process."""
    found = ahocorasick.Automaton()
    for gram in map("".join, product(hexdigits[:16], repeat=HEX_GRAM)):
        found.add_word(gram, ("hex", HEX_GRAM))
    for kind, rule in RULES.items():
        for word in rule.keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def secrets_in(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of each secret, sorted; characters from 0, end exclusive.

    Within a kind, matches are leftmost and do not overlap. A match that fails its
    check is dropped with all its characters.
    """
    lowered = text.lower() if text.isascii() else text.translate(LOWER)  # both keep the length
    free = dict.fromkeys(RULES, 0)  # where each kind's next match may start
    found = []
    for last, (kind, length) in keywords().iter(lowered):
        start = last + 1 - length
        if start < free[kind]:
            continue
        rule = RULES[kind]
        match = rule.pattern.match(text, start)
        if match:
            free[kind] = match.end()
            if rule.valid(match):
                found.append((start, kind, match.end()))
    return sorted(found, key=lambda s: (s[0], ORDER[s[1]]))


def secrets_of(text: Column) -> Column:
    """The secrets of a text column as an array of ``kind``, ``start`` and ``end``, sorted by start, then by kind."""

    @F.arrow_udf(SECRETS)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": s, "end": e} for s, k, e in secrets_in(t.as_py())] for t in texts], ARROW_SECRETS)

    return scan(whole_text(text))


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``, which replaces one of that name.

    Every row stays as it is, repeated rows included. Null and empty texts hold no
    secrets. Texts are read whole, in time proportional to their length.
    """
    return docs.withColumn("secrets", secrets_of(F.col(text_col)))


def redacted(text: str) -> str:
    """``text`` with every secret replaced by its kind, such as ``[access]``; of secrets that overlap, by the first one's."""
    out, at = [], 0
    for start, kind, end in secrets_in(text):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in the texts replaced by their kinds. Null texts stay null; other columns and all rows stay."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if not t.is_valid else redacted(t.as_py()) for t in texts], pa.string())

    return docs.withColumn(text_col, redact(F.col(text_col)))
