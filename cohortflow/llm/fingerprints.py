"""Fingerprints that tell how much text two documents share.

The polynomial hash of every prefix of a text is computed modulo a prime.  From the hashes of two prefixes
follows the hash of the span between them, so any two spans can be compared at once, and how far two texts agree
from given places on is found by binary search.

A fingerprint keeps the prefix hashes at up to ``CUTS`` places that the text around them chooses, so they
move along when text is inserted, and at up to ``STEPS`` places at equal distances from the start.  It has a bounded
size, and two fingerprints still tell which spans between such places are equal.  Likeness is the share of the longer
text that lies in common spans, exact to about one distance between places.

A missing text is empty.  Equal texts have equal fingerprints and a likeness of 1.
"""

from __future__ import annotations

import struct
from binascii import a2b_base64, b2a_base64
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortflow.llm.common import blocks, texts

PRIME = (1 << 31) - 1
BASES = (1_000_003_741, 1_414_213_573)
NOTHING = (0, 0)
PIECE = 1 << 17
WINDOW, MIX = 8, 0x9E3779B97F4A7C15  # how many code points choose a place, and an odd number that mixes them
CUTS, STEPS = 16, 16


@cache
def _powers(base: int) -> np.ndarray:
    """``base`` to the power of 0 to ``PIECE``."""
    powers = np.ones(1, np.int64)
    while len(powers) <= PIECE:
        powers = np.concatenate([powers, powers * pow(base, len(powers), PRIME) % PRIME])
    return powers[:PIECE + 1]


def _prefix_sums(codes: np.ndarray) -> list[np.ndarray]:
    """For each base the sums over all prefixes of at most ``PIECE`` code points, from which
    ``_hashes_at`` gives their hashes.  The terms are only brought near ``PRIME``, so that no sum overflows."""
    sums = []
    for base in BASES:
        terms = codes * _powers(pow(base, -1, PRIME))[1:len(codes) + 1]
        high = terms >> 31
        terms &= PRIME
        terms += high
        sums.append(np.cumsum(terms, out=terms))
    return sums


def _hashes_at(sums: list[np.ndarray], ends: np.ndarray, before: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The hashes of the prefixes that end at ``ends``, all above 0, after a text with the hashes ``before``."""
    return list(zip(*((((s[ends - 1] + start) % PRIME) * _powers(base)[ends] % PRIME).tolist() for s, base, start in zip(sums, BASES, before))))


def span_hash(start: tuple[int, ...], end: tuple[int, ...], length: int) -> tuple[int, ...]:
    """The hash of the ``length`` code points between two prefixes, from the hashes of both."""
    if start == NOTHING:
        return end
    return tuple([(e - s * pow(base, length, PRIME)) % PRIME for s, e, base in zip(start, end, BASES)])


class Prefixes(NamedTuple):
    """Places in a text, in order, and the hashes of the prefixes that end there."""

    places: list[int]
    hashes: list[tuple[int, ...]]

    def span(self, i: int, j: int) -> tuple:
        """Length and hash of the text between two places."""
        length = self.places[j] - self.places[i]
        return length, span_hash(self.hashes[i], self.hashes[j], length)


def _codes(text: str) -> np.ndarray:
    """The code points of ``text``, raised by 1 so that none is 0."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64) + 1


def all_prefixes(text: str) -> Prefixes:
    """Every prefix of ``text``."""
    codes, hashes = _codes(text), [NOTHING]
    for at in range(0, len(codes), PIECE):
        part = codes[at:at + PIECE]
        hashes += _hashes_at(_prefix_sums(part), np.arange(1, len(part) + 1), hashes[-1])
    return Prefixes(list(range(len(codes) + 1)), hashes)


def common_extension(a: Prefixes, i: int, b: Prefixes, j: int) -> int:
    """How many places two texts agree for, from place ``i`` of one and ``j`` of the other."""
    low, high = 0, min(len(a.places) - i, len(b.places) - j) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def _grid(length: int) -> int:
    """The distance of the places at equal distances: a power of two, so that those of a longer text are also
    places of a shorter one."""
    return 1 << max(0, (length - 1) // STEPS).bit_length()


@cache
def _mixers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``MIX`` and of its inverse modulo 2^64."""
    rise = np.cumprod(np.full(PIECE, MIX, np.uint64))
    return rise, np.cumprod(np.full(PIECE, pow(MIX, -1, 1 << 64), np.uint64))


def _windows(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``WINDOW`` neighbouring code points, whose high bits are well mixed."""
    rise, fall = _mixers()
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes.view(np.uint64) * fall[:len(codes)], out=sums[1:])
    return (sums[WINDOW:] - sums[:-WINDOW]) * rise[WINDOW - 1:len(codes)]


class Fingerprint(NamedTuple):
    length: int
    level: int
    total: tuple[int, ...]
    cuts: list[tuple[int, int, tuple[int, ...]]]  # place, level and prefix hash
    steps: list[tuple[int, ...]]  # prefix hashes


def fingerprint(text: str) -> str:
    """The fingerprint of ``text``, in printable characters.  A place is a cut if the hash of the window before it
    begins with ``level`` zero bits; the level is raised until at most ``CUTS`` are left.  Where a window comes
    again, only its first place counts."""
    codes = _codes(text)
    level = max(0, (len(codes) // CUTS).bit_length() - 2)
    grid, before, found, steps = _grid(len(codes)), NOTHING, {}, []
    for at in range(0, len(codes), PIECE - WINDOW + 1):  # the last windows reach into the next piece
        part = codes[at:at + PIECE]
        windows = _windows(part) if len(part) >= WINDOW else np.empty(0, np.uint64)
        chosen = np.flatnonzero(windows <= np.uint64(((1 << 64) - 1) >> level))
        new = min(PIECE - WINDOW + 1, len(part))
        marks = np.arange(grid - at % grid, new + 1, grid)
        hashes = _hashes_at(_prefix_sums(part), np.concatenate([chosen + WINDOW, marks, [new]]), before)
        for window, place, prefix in zip(windows[chosen].tolist(), chosen.tolist(), hashes):
            found.setdefault(window, (at + place + WINDOW, prefix))
        steps += hashes[len(chosen):-1]
        before = hashes[-1]
    cuts = [(place, 64 - window.bit_length(), prefix) for window, (place, prefix) in found.items()]
    while len(cuts) > CUTS:
        level += 1
        cuts = [c for c in cuts if c[1] >= level]
    numbers = [len(codes), level, *before, len(cuts)]
    for place, above, prefix in cuts:
        numbers += (place, above, *prefix)
    for prefix in steps:
        numbers += prefix
    return b2a_base64(struct.pack(f"<{len(numbers)}I", *numbers), newline=False).decode()


def read_fingerprint(printed: str) -> Fingerprint:
    data = a2b_base64(printed)
    length, level, one, two, count, *rest = struct.unpack(f"<{len(data) // 4}I", data)
    cuts, steps = rest[:4 * count], rest[4 * count:]
    return Fingerprint(length, level, (one, two), list(zip(cuts[::4], cuts[1::4], zip(cuts[2::4], cuts[3::4]))), list(zip(steps[::2], steps[1::2])))


def likeness(a: str, b: str) -> float:
    """The share of the longer text that both have in common, as far as their fingerprints tell."""
    if a == b:
        return 1.0
    pair = read_fingerprint(a), read_fingerprint(b)
    grid, level = max(_grid(p.length) for p in pair), max(p.level for p in pair)
    starts, ends = [], []
    for length, _, total, cuts, steps in pair:
        every = grid // _grid(length)
        steps = [NOTHING, *steps[every - 1::every]]
        starts.append(Prefixes([grid * i for i in range(len(steps))], steps))
        cuts = [(place, prefix) for place, above, prefix in cuts if above >= level and place < length]
        ends.append(Prefixes([0, *(c[0] for c in cuts), length], [NOTHING, *(c[1] for c in cuts), total]))
    known = common = grid * common_extension(starts[0], 0, starts[1], 0)

    one, other = ends
    where = {other.span(j, j + 1): j for j in range(len(other.places) - 1)}
    i, used = 0, set()
    while i < len(one.places) - 1:
        j = where.get(one.span(i, i + 1))
        if j is None or j in used:
            i += 1
            continue
        steps = common_extension(one, i, other, j)
        used.update(range(j, j + steps))
        end = one.places[i + steps]
        common += max(0, end - max(one.places[i], known))
        i += steps
    return min(1.0, common / max(p.length for p in pair))


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, fingerprint`` for each document."""
    return compare_texts(texts(docs).withColumn("n_chars", F.length("text").cast("long")), [])


def compare_texts(rows: DataFrame, others: list[str]) -> DataFrame:
    """``rows`` with the ``fingerprint`` of their ``text``, and for each text column in ``others`` its fingerprint,
    ``<name>_fingerprint``, and its likeness to the text, ``near_<name>``.  The texts themselves are left out."""
    kept = [f for f in rows.schema if f.name not in ("text", *others)]
    names = [*(f.name for f in kept), "fingerprint", *(n for o in others for n in (f"{o}_fingerprint", f"near_{o}"))]

    def compute(batches):
        for batch in batches:
            for part, values in blocks(batch):
                own = [fingerprint(t or "") for t in values]
                columns = [pa.array(own, pa.string())]
                for other in others:
                    found = [fingerprint(t or "") for t in part.column(other).to_pylist()]
                    columns += [pa.array(found, pa.string()), pa.array(map(likeness, own, found), pa.float64())]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *columns], names)

    made = StructType([*kept, *(StructField(n, DoubleType() if n.startswith("near_") else StringType()) for n in names[len(kept):])])
    return rows.mapInArrow(compute, made)
