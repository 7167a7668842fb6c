"""Token ids of whole texts."""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pyarrow as pa
import xxhash

from cadastra.llm.words import strings, utf8

#: Bytes that surely begin a character that isn't white space.
_NOT_SPACE = np.zeros(256, bool)
_NOT_SPACE[0x21:0x7F] = True
_NOT_SPACE[0xC3:0xE0] = True


#: A private character that hardly any text holds.
MARK = "\U000F5C5C"


class TextEncoder:
    """Encodes texts with a tokenizer file, each different word only once.

    Texts are cut before a blank that a word follows.  Tokenizers that split words
    there themselves, as byte-level and word-end BPE do, give the same ids for the
    pieces as for the whole text.  Strings of special tokens are ordinary text.
    The ids of words are kept between calls, in sorted arrays of at most about
    ``remembered`` bytes.  Words are told apart by 64-bit hashes.
    """

    def __init__(self, path: str, remembered: int = 96 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import AddedToken, Tokenizer

        self.path, self._joined = path, Tokenizer.from_file(path)
        self._joined.encode_special_tokens = True
        self._joined.add_tokens([AddedToken(MARK, normalized=False)])
        self._mark = self._joined.token_to_id(MARK)
        self.remembered = remembered
        self._forget()

    @functools.cached_property
    def tokenizer(self):
        """The tokenizer without the mark.  Few texts need it, and it takes up much memory."""
        from tokenizers import Tokenizer

        plain = Tokenizer.from_file(self.path)
        plain.encode_special_tokens = True
        return plain

    def _forget(self) -> None:
        self.words, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.ids = np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a large-string column without nulls, and each text's bounds in them."""
        data, bounds = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = np.append((data[:-1] == 0x20) & _NOT_SPACE[data[1:]], False)
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        pieces = strings(data, np.append(starts, len(data))).dictionary_encode()
        place = self._places(pieces.dictionary)[pieces.indices.to_numpy()]
        sizes = self.lengths[place]
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        source = self.starts[place] - ends[:-1]
        return self.ids[np.repeat(source, sizes) + np.arange(ends[-1])], ends[np.searchsorted(starts, bounds)]

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the words stand in the arrays; new ones are added."""
        if self.ids.nbytes + self.words.nbytes + self.starts.nbytes + self.lengths.nbytes > self.remembered:
            self._forget()
        own = words.cast(pa.large_binary()).to_pylist()
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own))
        place = np.searchsorted(self.words, keys)
        known = np.append(self.words, np.uint64(0))[place] == keys
        known &= place < len(self.words)
        new = np.flatnonzero(~known)
        if not len(new):
            return place
        new = new[np.argsort(keys[new])]
        ids, lengths = (np.concatenate(x) for x in zip(
            *(self._encode_words([own[k].decode() for k in new[at:at + 10_000]]) for at in range(0, len(new), 10_000))))
        ends = len(self.ids) + np.cumsum(lengths)
        to = place[new]
        self.words = np.insert(self.words, to, keys[new])
        self.starts = np.insert(self.starts, to, ends - lengths)
        self.lengths = np.insert(self.lengths, to, lengths)
        self.ids = np.concatenate([self.ids, ids])
        return np.searchsorted(self.words, keys)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has.  Many go to the tokenizer as one text, with a
        mark after each, as every text costs it some time."""
        ids = array("I")
        texts = [MARK.join([*words[at:at + 50], ""]) for at in range(0, len(words), 50)]
        for found in self._joined.encode_batch_fast(texts, add_special_tokens=False):
            ids.extend(found.ids)
        marked = np.frombuffer(ids, np.uint32)
        ends = np.flatnonzero(marked == self._mark)
        if len(ends) == len(words):
            return np.delete(marked, ends), np.diff(ends, prepend=-1) - 1
        # A word holds the mark itself.
        single = [np.array(found.ids, np.uint32) for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.concatenate(single), np.array([len(x) for x in single])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return TextEncoder(path)
