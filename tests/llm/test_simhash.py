"""SimHash groups against all pairs."""

import re

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import simhash
from cohortflow.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, distance):
    """The smallest index reachable from each point."""
    near = [[j for j, q in enumerate(points) if (p ^ q).bit_count() <= distance] for p in points]
    root, before = list(range(len(points))), None
    while root != before:
        root, before = [min(root[j] for j in js) for js in near], root
    return root


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(list("aBÉ é\t\x1c\x85\xa0\n.")), max_size=40))
def test_fingerprint(text):
    assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


def cloud(rng, centres, near):
    """Fingerprints around a few centres, a chain among them."""
    out = []
    for c in rng.integers(0, 1 << 63, centres):
        out += [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(near)]
    step = 7
    for i in range(12):
        step ^= 15 << (4 * i)
        out.append(step)
    return sorted(set(out))


def test_tree_finds_the_groups_of_all_pairs():
    rng = np.random.default_rng(3)
    points = cloud(rng, 20, 40)
    links = simhash.spanning_links(np.array(points, np.uint64), 4)
    place = {p: i for i, p in enumerate(points)}
    root = list(range(len(points)))
    for a, b in links:
        root[place[a]] = place[b]
    expected = plain_groups(points, 4)
    assert len({(r, e) for r, e in zip(root, expected)}) == len(set(expected)) == len(set(root))


def test_every_close_pair_shares_a_shard():
    rng = np.random.default_rng(4)
    for count in (10, 10 ** 8, 10 ** 12):
        masks = simhash.shard_masks(count, 4)
        for _ in range(200):
            flip = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(flip & m == 0 for m in masks)


def test_linked_groups_on_spark(spark):
    points = cloud(np.random.default_rng(8), 15, 12)
    nodes = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in points], "fingerprint long")
    links = simhash.link_fingerprints(nodes, 4, len(points))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    got = [roots.get(int(np.uint64(p).view(np.int64)), p) for p in points]
    expected = plain_groups(points, 4)
    assert len(set(zip(got, expected))) == len(set(expected)) == len(set(got))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(-20, 20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (500, 499), (499, 500)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: -20 for i in range(-20, 21)}, **{100 + i: 100 for i in range(30)}, 500: 499, 499: 499}


def test_odd_rows(docs):
    base = " ".join(f"w{i * i % 97}" for i in range(400))
    rows = [(5, None), (3, ""), (9, " \n"), (4, "one"), (2, "one"), (None, "one"), (8, base), (7, base + " more"), (7, base), (10, "other words here now then")]
    got = sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in simhash.near_duplicate_groups(docs(rows)).collect())
    assert got == [(False, 2, 2), (False, 3, 3), (False, 4, 2), (False, 5, 3), (False, 7, 7), (False, 7, 7), (False, 8, 7), (False, 9, 3),
                   (False, 10, 10), (True, 0, 2)]
    stay = simhash.drop_near_duplicates(docs(rows))
    assert stay.columns == ["doc_id", "text", "digest"]
    assert sorted(r.doc_id or 0 for r in stay.collect()) == [0, 2, 3, 7, 7, 10]
    assert simhash.near_duplicate_groups(docs([])).count() == 0
