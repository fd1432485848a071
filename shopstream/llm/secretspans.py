"""Secrets in texts: known forms by pattern, unknown ones by how badly they compress.

Patterns find assigned passwords and tokens, cloud access keys and long hexadecimal runs.
Beyond them, a long run of key characters near a word such as "key" or "credential" is
measured: how many bytes does it add to a zstandard frame that is primed with common
identifiers and with the text around it? Names, paths and repeated values add few bytes;
random keys add about as much as random characters of the same alphabet and are reported.

Keys are often wrapped into lines. What makes the first line suspicious holds for all lines
that adjoin it, and lines of equal length with a shorter last one are measured as one key.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")
_SENSITIVE = re.compile(r"(?ai)key|secret|token|passw|credential|private|auth|bearer|login")
#: The head of a private key block with its header fields; the key follows.
_HEAD = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:\s*[A-Za-z-]+:\x20[^\r\n]*[\r\n])*\s*")
#: What may stand between the lines of a key: line ends, also escaped ones, and marks of quotes and comments.
_BETWEEN = re.compile(r"""[\s\\"',;>#*|+]+""")
_LAST_LINE = re.compile(r"""[\s\\"',;>#*|]*[\r\n\\][\s"'>#*|]*((?!n?-)[A-Za-z0-9+/_-]+(={0,2}))(?=["'\\]|[\x20\t]*[\r\n]|\s*(?:-----|\Z))(\\?n?\s*-----)?""")

CONTEXT_CHARS = 48       # how far before a candidate a sensitive word may stand
AROUND_CHARS = 2048      # text on either side that primes the compressor
LEAST_NOVELTY = 0.7      # added bytes for each character of the candidate
LEAST_SHARE = 0.9        # of what random characters add, where that is less

#: Alphabets that keys are written in, from small to large.
ALPHABETS = (string.digits, string.digits + "ABCDEF", string.digits + "abcdef", string.ascii_uppercase, string.ascii_lowercase,
             string.ascii_uppercase + "234567", string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits,
             string.ascii_letters, string.ascii_letters + string.digits + "+/_-=")

#: Words common in code and configuration, which the compressor knows beforehand.
IDENTIFIERS = (
    "import from return function class public private static const default config configuration settings environment "
    "username password secret token api_key access_key private_key client_id client_secret authorization bearer "
    "application controller service repository manager factory handler listener request response session connection "
    "database localhost production development staging version identifier description parameter attribute property "
    "https://www. http:// .com/ .org/ /usr/local/bin /var/log /home/user 0123456789 abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def added_bytes(candidate: str, around: str) -> int:
    """Bytes that ``candidate`` adds to a frame primed with identifiers and the text around it."""
    primer = zstandard.ZstdCompressionDict((IDENTIFIERS + " " + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False, write_dict_id=False)
    return len(packer.compress(candidate.encode())) - len(packer.compress(b""))


@lru_cache(maxsize=4096)
def random_novelty(alphabet: str, size: int) -> float:
    """Added bytes for each character of ``size`` random characters, the mean of four draws."""
    rng = random.Random(size)
    return sum(added_bytes("".join(rng.choices(alphabet, k=size)), "") for _ in range(4)) / (4 * size)


def is_novel(candidate: str, around: str) -> bool:
    """Whether ``candidate`` adds about as many bytes as a random key of its alphabet and length."""
    used = set(candidate)
    alphabet = next((a for a in ALPHABETS if used <= set(a)), ALPHABETS[-1])
    least = min(LEAST_NOVELTY, LEAST_SHARE * random_novelty(alphabet, min(len(candidate), 1024)))
    return added_bytes(candidate, around) >= least * len(candidate)


def _suspicious(text: str) -> list[list[tuple[int, int]]]:
    """Runs of key characters after a sensitive word, each with those that adjoin it."""
    blocks, end, heads = [], -1, {m.end() for m in _HEAD.finditer(text)}
    for m in _CANDIDATE.finditer(text):
        a, b = m.span()
        if end >= 0 and _BETWEEN.fullmatch(text, end, a):
            blocks[-1].append((a, b))
        elif a in heads or _SENSITIVE.search(text, max(0, a - CONTEXT_CHARS), a):
            blocks.append([(a, b)])
        else:
            end = -1
            continue
        end = b
    return blocks


def _wrapped(text: str, lines: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """``lines`` parted into keys: lines of equal length and a shorter last one belong together."""
    keys, full = [], 0
    for a, b in lines:
        if full and b - a <= full:
            keys[-1].append((a, b))
        else:
            keys.append([(a, b)])
            full = b - a
        if b - a < full:
            full = 0
    if full and (m := _LAST_LINE.match(text, lines[-1][1])) and len(m[1]) < full and (len(keys[-1]) > 1 or m[2] or m[3]):
        keys[-1].append(m.span(1))
    return keys


def _novel(text: str, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The new keys among suspicious lines, without those that overlap ``known`` spans."""
    def measured(lines: list[tuple[int, int]]) -> bool:
        around = text[max(0, lines[0][0] - AROUND_CHARS): lines[0][0]] + text[lines[-1][1]: lines[-1][1] + AROUND_CHARS]
        return is_novel("".join(text[a:b] for a, b in lines), around)

    found = []
    for block in _suspicious(text):
        for key in _wrapped(text, block):
            key = [(a, b) for a, b in key if not any(x < b and a < y for x, y in known)]
            if key and measured(key):
                found += key
            elif len(key) > 1:
                found += [(a, b) for a, b in key if b - a >= 16 and measured([(a, b)])]
    return found


def spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind. Null and empty texts have none."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if _SENSITIVE.search(text):
        found += [("novel", a, b) for a, b in _novel(text, [(a, b) for _, a, b in found])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _by_row(work: Callable, kind: str):
    @F.pandas_udf(kind)
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(work, na_action=None)
    return run


def secret_spans(text: Column) -> Column:
    """The secrets of a text as an array of (kind, start, end); empty for a null or empty text."""
    return _by_row(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in spans(t)],
                   "array<struct<kind:string,start:int,end:int>>")(text)


def without_secrets(text: Column, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping ones by a single mark. Null stays null."""
    def clean(t: str | None) -> str | None:
        if not t:
            return t
        parts, at = [], 0
        for _, a, b in spans(t):
            if a >= at:
                parts += [t[at:a], mark]
            at = max(at, b)
        return "".join([*parts, t[at:]])
    return _by_row(clean, "string")(text)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, secrets) for every row; other columns are not read."""
    return docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("secrets"))
