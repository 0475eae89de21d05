"""Fast tokenization of whole texts with a tokenizer file.

Word tokenizers drop white space and never join characters across it, so a
text's ids are the ids of its white-space separated strings in a row. Each
different string is encoded once and remembered by the Python worker.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from branchlens.llm.textarrays import LOWER, byte_class, pieces

REMEMBERED = 500_000
_STOPS = frozenset(".,!?;:")
_LETTER = byte_class((0x61, 0x7A))
# ASCII punctuation but the apostrophe, which may belong to the word before it.
_MARK = byte_class((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def marks_apart(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts, as bytes and offsets, with a space between each a-z and a mark after it."""
    at = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
    return np.insert(data, at, 32), offsets + np.searchsorted(at, offsets)


class WordEncoder:
    """Encodes batches of texts; about ``REMEMBERED`` strings are kept.

    Raises ``ValueError`` for a tokenizer whose ids depend on white space.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids(" ab.\n cd") != ids("ab") + ids(".") + ids("cd"):
            raise ValueError(f"{path} is no word tokenizer: its ids depend on white space")
        self.ignores_case = ids("AB") == ids("ab")
        letters, marks = (bytes(np.flatnonzero(kind).astype(np.uint8)).decode() for kind in (_LETTER, _MARK))
        self.cuts_marks = all(ids(" ".join(a + m for a in letters)) == ids(" ".join(f"{a} {m}" for a in letters)) for m in marks)
        self.control = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cuts: dict[str, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _keep(self, word: str, ids) -> None:
        self.slots[word] = len(self.ends) - 1
        self.ids.extend(ids)
        self.ends.append(len(self.ids))

    def _learn(self, words: list[str]) -> None:
        """Encode strings in long lines and cut the ids again by word number."""
        letters = [w for w in words if w.isalpha()]
        for word in set(words).difference(letters):
            self._keep(word, self.tokenizer.encode(word, add_special_tokens=False).ids)
        for i in range(0, len(letters), 16_384):
            part = letters[i : i + 16_384]
            lines = [part[j : j + 64] for j in range(0, len(part), 64)]
            for line, coded in zip(lines, self.tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False)):
                number = np.array([*coded.word_ids, -1])
                last = np.flatnonzero(number[1:] != number[:-1])
                if len(last) != len(line):  # some letters were split or dropped
                    for word in line:
                        self._keep(word, self.tokenizer.encode(word, add_special_tokens=False).ids)
                    continue
                first = len(self.ends) - 1
                self.slots.update(zip(line, range(first, first + len(line))))
                self.ends.frombytes((last + 1 + len(self.ids)).tobytes())
                self.ids.extend(coded.ids)

    def _cuts(self, end: str) -> bool:
        """Whether the tokenizer always cuts between a letter and the stop after it.
        It may not where normalising leaves a mark behind the letter."""
        known = self.cuts.get(end)
        if known is None:
            ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
            known = self.cuts[end] = ids(end) == ids(end[0]) + ids(end[1])
        return known

    def _find(self, words: list[str]) -> np.ndarray:
        slots = self.slots
        new = [w for w in words if w not in slots]
        # "word," is "word" and ",": most strings with a stop need no encoding.
        stopped = [w for w in new if w and w[-1] in _STOPS and w[:-1].isalpha() and self._cuts(w[-2:])]
        whole = set(new).difference(stopped).union(w[:-1] for w in stopped).union(_STOPS)
        self._learn([w for w in whole if w not in slots])
        for w in stopped:
            a, b = slots[w[:-1]], slots[w[-1]]
            self._keep(w, self.ids[self.ends[a] : self.ends[a + 1]] + self.ids[self.ends[b] : self.ends[b + 1]])
        return np.fromiter(map(slots.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of all texts in a row, each text followed by
        ``end_id``, and where each text begins. Nulls count as empty."""
        if len(self.slots) > REMEMBERED:
            self._forget()
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        ((_, _, data, offsets),) = pieces(texts, limit=1 << 60)
        strings = lambda bytes_, ends: pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(bytes_))
        texts = strings(data, offsets)
        if self.ignores_case:
            lower = strings(LOWER[data], offsets)
            if not any(pc.any(pc.match_substring(lower, c)).as_py() for c in self.control):
                # "word," and "word" then need only one string to be remembered.
                texts = strings(*marks_apart(LOWER[data], offsets)) if self.cuts_marks else lower
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        slots = self._find(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        words = split.offsets.to_numpy() - split.offsets[0].as_py()
        # The end id is one more remembered string at the end of each text.
        self._keep("", [])
        self._keep("\n", [end_id])
        slots = np.insert(slots, words[1:], self.slots["\n"])
        known = pa.LargeListArray.from_arrays(pa.array(np.array(self.ends)), pa.array(np.array(self.ids)))
        found = known.take(pa.array(slots))
        bounds = found.offsets.to_numpy()[words + np.arange(len(words))]
        return found.values.to_numpy(), bounds


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return WordEncoder(path)
