"""Prefix hashes and common extensions against plain strings."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import fingerprints as fp

short = st.text(st.sampled_from("aab\x00é😀"), max_size=30)


def shared(a, b):
    return len(os.path.commonprefix([a, b]))


@settings(max_examples=300, deadline=None)
@given(short, short, st.data())
def test_spans_and_extensions(a, b, data):
    i, j = data.draw(st.integers(0, len(a))), data.draw(st.integers(0, len(b)))
    k, m = data.draw(st.integers(i, len(a))), data.draw(st.integers(j, len(b)))
    one, other = fp.all_prefixes(a), fp.all_prefixes(b)
    assert (one.span(i, k) == other.span(j, m)) == (a[i:k] == b[j:m])
    assert fp.common_extension(one, i, other, j) == shared(a[i:], b[j:])


def test_long_texts_are_hashed_in_pieces():
    rng = np.random.default_rng(1)
    a = "".join(map(chr, rng.integers(97, 123, 3 * fp.PIECE + 5)))
    b = a[17:fp.PIECE * 2 + 100] + "!" + a[-40:]
    one, other = fp.all_prefixes(a), fp.all_prefixes(b)
    assert fp.common_extension(one, 17, other, 0) == fp.PIECE * 2 + 83
    assert other.span(len(b) - 40, len(b)) == one.span(len(a) - 40, len(a))
    kept = fp.read_fingerprint(fp.fingerprint(a))
    assert kept.total == one.hashes[-1] and kept.length == len(a)
    assert 4 <= len(kept.cuts) <= fp.CUTS and fp.STEPS / 2 <= len(kept.steps) <= fp.STEPS
    assert all(prefix == one.hashes[place] for place, _, prefix in kept.cuts)
    assert all(prefix == one.hashes[(i + 1) * fp._grid(len(a))] for i, prefix in enumerate(kept.steps))


def test_likeness():
    rng = np.random.default_rng(2)
    words = ["".join(map(chr, rng.integers(97, 123, n))) for n in rng.integers(2, 9, 500)]
    text = " ".join(rng.choice(words, 2000))
    near = lambda other: fp.likeness(fp.fingerprint(text), fp.fingerprint(other))
    assert near(text) == 1 and near("") == 0 and near(" ".join(rng.choice(words, 2000))) < 0.05
    n, slack = len(text), 0.25
    for other, expected in ((text[:n // 2], 0.5), (text[:2 * n // 3] + "x" * (n // 3), 2 / 3), ("A new beginning. " + text, 1), (text[n // 3:], 2 / 3),
                            (text[:n // 2] + " and a remark " + text[n // 2:], 1)):
        assert expected - slack <= near(other) <= expected + 0.01, expected
        assert near(other) == fp.likeness(fp.fingerprint(other), fp.fingerprint(text))
    same = "the same line again\n" * 500
    assert fp.likeness(fp.fingerprint(same), fp.fingerprint(same[:6000] + text[:4000])) > 0.5


@settings(max_examples=200, deadline=None)
@given(short, short)
def test_fingerprints_of_short_texts(a, b):
    one, other = fp.fingerprint(a), fp.fingerprint(b)
    assert (one == other) == (a == b)
    assert 0 <= fp.likeness(one, other) <= 1 and (fp.likeness(one, other) == 1) == (a == b)


def test_on_spark(docs):
    rows = [(1, None), (2, ""), (2, "é😀"), (None, "é😀"), (5, "long text " * 100_000)]
    got = {(r.doc_id, r.n_chars): r.fingerprint for r in fp.document_fingerprints(docs(rows)).collect()}
    assert got == {(i, len(t or "")): fp.fingerprint(t or "") for i, t in rows}
    compared = fp.compare_texts(docs([(1, "ab"), (2, None)]).withColumnRenamed("digest", "other"), ["other"])
    assert compared.columns == ["doc_id", "fingerprint", "other_fingerprint", "near_other"]
    assert fp.document_fingerprints(docs([])).count() == 0
