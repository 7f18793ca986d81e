"""Allow and block rules for URLs, matched all at once by bit-parallel automata.

Every character of every rule is one bit of a wide mask (64 bits to a word).  A URL
is read once: each character shifts the mask by one and keeps the bits whose rule
has that character there (Shift-And); a wildcard's bit may also stay.  The bits of
last characters tell which rules match.  Tasks run the URLs of a batch side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``host`` stands for itself and its subdomains; ``path`` is how paths begin."""

    verdict: str
    host: str
    path: str = "/"


#: Words that, standing alone in a host name, mark kinds of sites that training text shouldn't come from.
UNWANTED_WORDS = {
    "adult": "adult escort escorts hentai nude porn porno sex xxx",
    "gambling": "bet bets betting bingo blackjack casino casinos jackpot lottery poker roulette slots sportsbook",
    "drug sales": "cialis levitra pills tramadol viagra",
    "pirated software": "crack cracks keygen serials torrent torrents warez",
    "advertising": "adclick ads adserver adservice banners clickbank doubleclick popunder",
    "loan offers": "cashadvance payday",
}
#: The same as globs, the form in which users give their own.
UNWANTED = tuple(f"*^{word}^*" for words in UNWANTED_WORDS.values() for word in words.split())

#: In patterns: any characters of a host name, any characters at all, one separator, one within the host name; and what ends a URL.
HOST_ANY, ANY, SEPARATOR, INNER, END = "\0", "\1", "\2", "\4", "\3"
CLASSES = {2: b".-_0123456789/\3", 4: b".-_0123456789"}
#: 64-bit words of state that a task holds at once.
STATE_WORDS = 1 << 22


def as_pattern(glob: str) -> str:
    """A glob over host and path: ``*`` is anything (in the host part, within it), ``^`` a separator or the end.

    Without a path it judges the host alone.
    """
    host, slash, path = glob.partition("/")
    start = "" if host.startswith(("*", "^")) else "."
    host = re.sub(r"\^(?=.*[^*^])", INNER, host + slash)  # only the last may be the end of the host
    whole = start + host.replace("*", HOST_ANY) + path.replace("*", ANY)
    whole = whole.replace("^", SEPARATOR)
    if whole[-1:] in (HOST_ANY, ANY):  # a match of the beginning is enough
        return whole[:-1]
    return whole + (END if slash else SEPARATOR if whole[-1:] != SEPARATOR else "")


def read_globs(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Globs from text files, one a line; empty lines and those that begin with ``#`` don't count."""
    lines = spark.read.text(path).select(F.trim("value").alias("value")).where("value <> '' and value not like '#%'")
    return tuple(r.value for r in lines.distinct().orderBy("value").collect())


class Automaton:
    """Matches canonical URLs (``.`` + host + path) as bytes against all ``patterns`` from their start on.

    The masks take a few bytes per character of the patterns: only bytes that occur in them
    have a row of their own.
    """

    def __init__(self, patterns: list[str]):
        bits: dict[int, list[int]] = {}
        begin, last, anywhere, in_host, at = [], [], [], [], 0
        for pattern in patterns:  # every pattern begins with a bit for its start
            begin.append(at)
            for c in pattern.encode():
                if c < 2:  # the bit before a wildcard may stay
                    (in_host if c == 0 else anywhere).append(at)
                    continue
                at += 1
                for each in CLASSES.get(c, (c,)):
                    bits.setdefault(each, []).append(at)
            last.append(at)
            at += 1
        self.words, self.last = at // 64 + 1, np.array(last, np.int64)
        self.begin, self.final, anywhere, in_host = map(self._mask, (begin, last, anywhere, in_host))
        self.stay = np.stack([anywhere | in_host, anywhere])  # elsewhere, and at a slash
        self.row = np.zeros(256, np.int64)
        self.row[list(bits)] = range(1, len(bits) + 1)
        self.step = np.stack([self._mask([]), *map(self._mask, bits.values())])

    def _mask(self, places: list[int]) -> np.ndarray:
        out, places = np.zeros(self.words, np.uint64), np.array(places, np.int64)
        np.bitwise_or.at(out, places // 64, np.uint64(1) << (places % 64).astype(np.uint64))
        return out

    def first(self, texts: list[bytes]) -> np.ndarray:
        """For each text, the number of the first pattern that matches a beginning of it, or -1."""
        some = max(1, STATE_WORDS // self.words)
        return np.concatenate([np.zeros(0, np.int64), *(self._first(texts[at : at + some]) for at in range(0, len(texts), some))])

    def _first(self, texts: list[bytes]) -> np.ndarray:
        size = np.array([len(t) for t in texts])
        order = np.argsort(-size, kind="stable")
        longest = int(size.max(initial=0))
        ends = np.searchsorted(-size[order], -np.arange(longest), "left")  # texts longer than each place
        data = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        start = np.r_[0, np.cumsum(size[order])][:-1]
        state = np.repeat(self.begin[None], len(texts), 0)
        found = state & self.final
        for place in range(longest):
            n = ends[place]
            c, now = data[start[:n] + place], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= self.step[self.row[c]]
            now &= self.stay[(c == 0x2F).astype(int)]
            now |= moved
            found[:n] |= now & self.final
        # patterns lie one after another, so the lowest bit belongs to the first
        word = (found != 0).argmax(1)
        value = found[np.arange(len(texts)), word]
        bit = np.log2((value & (~value + np.uint64(1))).astype(float), where=value != 0, out=np.zeros(len(texts))).astype(np.int64)
        out = np.empty(len(texts), np.int64)
        out[order] = np.where(value != 0, np.searchsorted(self.last, 64 * word + bit), -1)
        return out


def _judge(rules: list[Rule], unwanted: Iterable[str]):
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    patterns = [f"{HOST_ANY}.{r.host}{r.path}" for r in ordered] + [as_pattern(glob) for glob in unwanted]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(patterns)
        names = np.array([*(r.host + r.path for r in ordered), None], object)
        verdicts = np.array([*(r.verdict for r in ordered), "block", "allow"], object)
        for batch in batches:
            first = automaton.first([b"." + x.encode() + END.encode() for x in batch.column(1).to_pylist()])
            rule = np.where(first < 0, len(ordered) + 1, np.minimum(first, len(ordered)))
            named = pa.array(names[np.minimum(rule, len(ordered))], pa.string())
            yield pa.record_batch([batch.column(0), named, pa.array(verdicts[rule], pa.string())], ["row", "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", keep: tuple[str, ...] = ("page_id",), unwanted: Iterable[str] = UNWANTED) -> DataFrame:
    """Judge every URL: ``keep`` columns, ``host``, ``path``, ``rule`` and ``verdict``, a row per input row.

    The host follows the first ``://``, lower-cased in ASCII; the path follows the
    host, up to a query or fragment.  Both are empty for a null or other text.  The
    longest fitting rule decides (of equally long ones, allow).  Without one,
    ``rule`` is null, and a URL that fits one of the globs in ``unwanted`` is blocked, any
    other allowed.  No shuffle.
    """
    after = F.when(F.instr(url_col, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rows = pages.select(F.struct(*keep).alias("row"), F.translate(host, upper, lower).alias("host"), path.alias("path"))
    rows = rows.select(F.struct("row.*", "host", "path").alias("row"), F.concat("host", "path").alias("url"))
    judged = rows.mapInArrow(_judge(rules, tuple(unwanted)), f"row {rows.schema['row'].dataType.simpleString()}, rule string, verdict string")
    return judged.select("row.*", "rule", "verdict")
