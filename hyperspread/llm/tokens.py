"""Token ids of whole texts, each distinct word being tokenized once."""

from __future__ import annotations

import os
from functools import cache

import numpy as np

# A process remembers the ids of about this many distinct words before it starts afresh.
REMEMBERED_WORDS = 1_200_000


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    For tokenizers that drop white space and never join characters across it. The ids are the same as
    for the text in one piece.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the machine already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(names.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for name, i in names.items() if name.endswith(suffix)]] = True
        self.words: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        split = [t.encode().split() for t in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        new: set[bytes] = set()
        for words in split:
            new.update(words)
        self._learn(new.difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def _learn(self, new: set[bytes]) -> None:
        """Encode words of letters, alone or before a punctuation mark, as one text; all others each by itself."""
        simple: list[bytes] = []
        parts: list[int] = []  # the least number of tokenizer's words in each
        others: list[bytes] = []
        for word in new:
            text = word.decode()
            if text.isalpha() or (text[-1] in ".,;:!?" and text[:-1].isalpha()):
                simple.append(word)
                parts.append(1 if text[-1].isalpha() else 2)
            else:
                others.append(word)
        whole = self.tokenizer.encode_batch_fast([b" ".join(simple).decode()], add_special_tokens=False)[0].ids
        ids = np.array(whole, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        cuts = np.cumsum([0, *parts])
        if len(ends) == cuts[-1]:
            at = (4 * np.append(0, ends)[cuts]).tolist()
            found = ids.tobytes()
            self.words.update((w, found[a:b]) for w, a, b in zip(simple, at, at[1:]))
        else:  # a letter that the tokenizer takes apart: the ends don't tell where words begin
            others += simple
        self.words.update(zip(others, self._each([w.decode() for w in others])))

    def _each(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for the tokenizer file at ``path``."""
    return WordEncoder(path)
