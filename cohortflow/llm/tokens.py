"""Encode whole texts with a ``tokenizers`` vocabulary, each distinct word once.

A byte-pair vocabulary encodes every word on its own, and most words of a corpus have been
seen before.  The encoder cuts a text where the vocabulary cuts it anyway and keeps the ids of
the words it has met, so the ids equal those of encoding the text as a whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, islice, repeat

import numpy as np

# A space or line break right before a word.  Vocabularies with leading spaces cut before such a space, and on both sides
# of such a line break.
_WORD_START = re.compile(r" (?=\S)|(?=\n\S)|(?<=\n)(?=\S)")
# Texts without these can be cut by replacing alone.  One pattern for each sign is found faster than one for both.
_LONG_SPACE, _LONG_BREAK = re.compile(r" (?:\s|\Z)"), re.compile(r"\n(?:\s|\Z)")
# Western letters, which normalisers treat one by one, and marks that end a run of letters.
_LETTERS = [chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and chr(c) not in "ªµº"]
_MARKS = ".,!?;:#$%&*|"
_PLAIN_WORD = re.compile(f" ?[{''.join(_LETTERS)}]+")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of vocabulary file ``name`` in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """``spaces`` says what the vocabulary does with the space before a word: "dropped", or
    "leading" if it belongs to the word, while a line break stands alone.  At most ``most`` words are remembered."""

    def __init__(self, vocabulary_text: str, spaces: str, most: int = 600_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary_text)
        self.cut = {"dropped": self._cut_dropped, "leading": self._cut_leading}[spaces]
        self.most = most
        normal, mapped = self.tokenizer.normalizer, ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): mapped.pre_tokenize_str(normal.normalize_str(c) if normal else c)[0][0] for c in [" ", *_LETTERS]}
        self.ends: dict[str, list[int]] = {}
        self.index: dict[str, int] = {}
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def _forget(self) -> None:
        """Keep the half that was learned first: frequent words turn up early."""
        half = len(self.index) // 2
        self.index = dict(islice(self.index.items(), half))
        self.starts, self.sizes = self.starts[:half], self.sizes[:half]
        self.pool = self.pool[:self.sizes.sum()]

    @staticmethod
    def _cut_dropped(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    @staticmethod
    def _cut_leading(text: str) -> list[str]:
        if "\x00" in text or _LONG_SPACE.search(text) or _LONG_BREAK.search(text):
            cuts = [m.start() for m in _WORD_START.finditer(text)]
            return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        return text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word.  A run of letters, which most words are but for marks at the end,
        goes straight to the vocabulary's merges; other words take the whole way."""
        ids, others, tokenize = [], [], self.tokenizer.model.tokenize
        for i, word in enumerate(words):
            run = word.rstrip(_MARKS)
            if _PLAIN_WORD.fullmatch(run):
                known = self.index.get(run) if len(run) < len(word) else None
                if known is None:
                    found = [t.id for t in tokenize(run.translate(self.letters))]
                else:
                    found = self.pool[self.starts[known]:self.starts[known] + self.sizes[known]].tolist()
                if len(run) < len(word):
                    end = word[len(run):]
                    if end not in self.ends:
                        self.ends = {} if len(self.ends) > 10_000 else self.ends
                        self.ends[end] = self.tokenizer.encode(end, add_special_tokens=False).ids
                    found += self.ends[end]
                ids.append(found)
            else:
                others.append(i)
                ids.append([])
        encoded = self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        for i, e in zip(others, encoded):
            ids[i] = e.ids
        return ids

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self.index))
        if not new:
            return
        if len(self.index) + len(new) > self.most:
            self._forget()
            new = list(words.difference(self.index))
        ids = self._encode_words(new)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))])

    def _codes(self, words: list[str]) -> np.ndarray:
        """The place of each word in the index; new words are learned."""
        index = self.index
        code = np.fromiter(map(index.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(code < 0).tolist()
        if new:
            self._learn({words[i] for i in new})
            if self.index is not index:  # others were forgotten
                self._learn(set(words))
                return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
            code[new] = [index[words[i]] for i in new]
        return code

    def encode(self, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, each text followed by id ``end``, and where each text
        begins (one more bound than texts)."""
        words = [self.cut(t) for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        code = self._codes(list(chain.from_iterable(words)))
        size = self.sizes[code]
        before = np.concatenate([[0], np.cumsum(size)])
        bounds = before[np.concatenate([[0], np.cumsum(counts)])]
        flat = self.pool[np.repeat(self.starts[code] - before[:-1], size) + np.arange(before[-1])]
        bounds = bounds + np.arange(len(bounds))
        out = np.full(bounds[-1], end, np.int32)
        is_id = np.ones(len(out), bool)
        is_id[bounds[1:] - 1] = False
        out[is_id] = flat
        return out, bounds


@lru_cache(maxsize=2)
def encoder(vocabulary_text: str, spaces: str) -> WordEncoder:
    """One encoder for each vocabulary and Python worker, kept from task to task."""
    return WordEncoder(vocabulary_text, spaces)
