"""Token ids of texts for vocabulary files in the JSON format of the tokenizers library.

Most words of a corpus occur again and again, and the library takes long for each.  Texts are
therefore cut where a token must end whatever stands around it, and each different piece is encoded
once by the library.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from tableshift.llm.batches import borders, spread

#: Pieces that are remembered in a Python process, then forgotten together, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 1_000_000, 60
#: New pieces that the library encodes at once.
AT_ONCE = 20_000
#: Letters and signs of ASCII.  An apostrophe may belong to the letters behind it, so it is none of them.
WORD_AND_SIGNS = re.compile(rb"([A-Za-z]*)([!-&(-/:-@\[-`{-~]*)").fullmatch


class Places(dict):
    """The place of each piece among those encoded, given when first asked for."""

    def __init__(self):
        self.new: list[bytes] = []
        self.next = 0

    def __missing__(self, piece: bytes) -> int:
        place = self.next
        self.next += 1
        self.new.append(piece)
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = place
        return place

    def of(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The places of all texts' pieces one after the other, and how many each text has."""
        count = np.fromiter(map(len, texts), np.int64, len(texts))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, int(count.sum())), count


class Lists:
    """Lists of ids laid out one after the other."""

    def __init__(self):
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def add(self, found: list) -> None:
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def joined(self, place: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the lists at these places, and how many those of each text have."""
        start = self.starts[place]
        sizes = self.starts[place + 1] - start
        return self.ids[spread(start, sizes)], np.diff(borders(sizes)[borders(count)])


def library(path: str, plain_marks: bool) -> Tokenizer:
    """The tokenizers library's own encoder for a file."""
    # Spark runs a task on each core, so the library gains nothing from threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = plain_marks
    return found


def encode_new(coder: Tokenizer, new: list[str]) -> list[list[int]]:
    """The ids of each piece, as the library gives them."""
    parts = (new[at : at + AT_ONCE] for at in range(0, len(new), AT_ONCE))
    return [e.ids for part in parts for e in coder.encode_batch_fast(part, add_special_tokens=False)]


class Words(dict):
    """The ids of each word, which the library's model gives when first asked for."""

    def __init__(self, model):
        self[b""] = []
        self.model = model

    def __missing__(self, word: bytes) -> list[int]:
        found = [t.id for t in self.model.tokenize(word.decode())]
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = found
        return found


class Encoder:
    """Encodes texts with one vocabulary file of lower-cased words, without adding special tokens.

    The vocabulary must drop white space, so that no token reaches across it.  Letters with signs behind
    them are two words, which go to the library's model directly; other pieces take its longer way.
    """

    def __init__(self, path: str):
        self.library = library(path, plain_marks=False)
        shown = self.library.normalizer and self.library.normalizer.normalize_str("aB;. c")
        if not shown or [t for t, _ in self.library.pre_tokenizer.pre_tokenize_str(shown)] != ["ab", ";.", "c"]:
            raise ValueError(f"{path} does not lower words and drop white space")
        self.size = self.library.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self.places, self.lists, self.words = Places(), Lists(), Words(self.library.model)

    def _learn(self) -> None:
        """Encodes the new pieces."""
        simple = [WORD_AND_SIGNS(p) for p in self.places.new]
        others = [p.decode(errors="replace") for p, x in zip(self.places.new, simple, strict=True) if not x]
        other = iter(encode_new(self.library, others))
        words = self.words
        self.lists.add([words[x[1].lower()] + words[x[2]] if x else next(other) for x in simple])
        self.places.new.clear()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        if self.places.next > REMEMBERED:
            self._forget()
        place, count = self.places.of([t.split() for t in texts])
        self._learn()
        return self.lists.joined(place, count)


#: One per vocabulary file and Python process.
encoder = lru_cache(maxsize=4)(Encoder)
