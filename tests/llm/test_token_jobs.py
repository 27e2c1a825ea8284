"""Token files, packing and the word-wise encoder against plain encoding."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortflow.llm import packing, token_files
from cohortflow.llm.tokens import WordEncoder, vocabulary

KINDS = [("byte_bpe_50k.json", "leading"), ("word_bpe_49k.json", "dropped")]
# Made up for the test: odd white space, accents, control characters, scripts, contractions.
ODD = ["", " ", "  a  b ", "a\n b\n\nc \t d", "don't  can 't", "é ́x", "a\x1cb \x1c c", "x  y 　z",
       "\x00 a \x00b", "<|endoftext|> a", "日本 語 text", "ΟΔΟΣ ΣΑΣ", "1 22  333 !!! ??", "word " * 3000, "a" * 5000]


def plain(name, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(folder, name))
    return [e.ids + [0] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name,spaces", KINDS)
def test_word_encoder_equals_plain_encoding(name, spaces, tokenizer_dir):
    encoder = WordEncoder(vocabulary(name, tokenizer_dir), spaces, most=50)
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, name))

    def same(texts):
        ids, bounds = encoder.encode(texts, 0)
        got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        assert got == [e.ids + [0] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

    same(ODD)
    alphabet = st.sampled_from(list("aB's1. \n\t-é́  \x1f\x85ſß中"))
    settings(max_examples=300, deadline=None)(given(st.lists(st.text(alphabet), min_size=1, max_size=4))(same))()


def test_token_files_hold_every_document_in_order(spark, docs, tokenizer_dir, tmp_path):
    rows = [(i * 7 % 101, t) for i, t in enumerate(ODD * 3)] + [(500, None), (None, "no id")]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs(rows), path, vocabulary(KINDS[0][0], tokenizer_dir), "leading")
    got = {r.doc_id: r for r in token_files.token_digests(spark, path).collect()}
    start = 0
    for (i, _), ids in sorted(zip(rows, plain(KINDS[0][0], tokenizer_dir, [t or "" for _, t in rows])), key=lambda x: (x[0][0] is not None, x[0][0])):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    some = token_files.read_tokens(spark, path, 10, 20)
    assert sorted(r.doc_id for r in some.collect()) == sorted(i for i, _ in rows if i is not None and 10 <= i <= 20)
    assert token_files.read_tokens(spark, path).select("n_tokens").where("doc_id = 500").first()[0] == 1


def test_packing_places_every_piece_without_gaps(spark, docs, tokenizer_dir):
    rng = np.random.default_rng(5)
    rows = [(i, "ab " * int(n)) for i, n in enumerate(rng.integers(0, 90, 600))] + [(900, None), (901, "ab " * 700), (901, "ab " * 700)]
    got = packing.pack_documents(docs(rows), 64, tokenizer_dir).toPandas()
    ids = dict(zip([i for i, _ in rows], plain(KINDS[1][0], tokenizer_dir, [t or "" for _, t in rows])))
    assert len(got) == sum(-(-len(ids[i]) // 64) for i, _ in rows)
    for r in got.itertuples():
        part = ids[r.doc_id][r.start:r.start + 64]
        assert (r.start, r.length, r.ids_crc32) == (r.piece * 64, len(part), crc(part))
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 64
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 64) + 2


@pytest.mark.parametrize("counts", [[0, 0, 0, 0, 5], [0, 3, 0, 0, 0], [0, 10, 10, 10, 10], [0] * 9])
def test_plan_gives_each_document_one_place(counts):
    counts = np.array(counts)
    used = np.zeros_like(counts)
    for (length, rank, *_), nxt in zip(p := packing.plan_sequences(counts).tolist(), [*p[1:], [None, 0]]):
        assert rank == used[length]
        used[length] = nxt[1] if nxt[0] == length else counts[length]
    assert (used == counts).all()


def test_plan_is_close_to_the_lower_bound_and_repeats_patterns():
    counts = np.bincount(np.random.default_rng(1).integers(1, 2049, 300_000), minlength=2049)
    plan = packing.plan_sequences(counts)
    used = plan[:, 2].max() + 1
    assert used <= 1.02 * np.ceil(counts @ np.arange(2049) / 2048)
    assert packing.fit_repeats(packing.enumerate_patterns(counts, 40_000), counts).sum() > used / 4


def test_files_follow_each_other_by_number(spark):
    rows = [(1, "part-99999-x.parquet", 0, 5), (2, "part-99999-x.parquet", 1, 7), (3, "part-100000-x.parquet", 0, 2), (4, "part-100001-x.parquet", 0, 1)]
    rows = spark.createDataFrame(rows, "doc_id long, file string, place long, n_tokens long")
    assert {r.doc_id: r.start for r in token_files.with_starts(rows, rows.select("file", "n_tokens")).collect()} == {1: 0, 2: 5, 3: 12, 4: 14}


def test_empty_table(spark, docs, tokenizer_dir, tmp_path):
    assert packing.pack_documents(docs([]), 64, tokenizer_dir).count() == 0
    path = str(tmp_path / "none")
    token_files.write_token_files(docs([]), path, vocabulary(KINDS[0][0], tokenizer_dir), "leading")
    assert token_files.token_digests(spark, path).count() == 0


def test_ids_equal_plain_encoding_around_line_breaks():
    import random

    from cohortflow.llm.tokens import WordEncoder, vocabulary

    rnd = random.Random(3)
    signs = ["a", "B", "é", ".", "\n", "\n", " ", " ", "\t", "\r", "'s", "7", "\x00", "　", "\x85"]
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 25))) for _ in range(5000)]
    encoder = WordEncoder(vocabulary("byte_bpe_50k.json"), "leading")
    ids, bounds = encoder.encode(texts, 0)
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b - 1].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [p.ids for p in plain]
