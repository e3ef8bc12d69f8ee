"""Token ids of many texts at once, from the vocabulary file of a public tokenizer.

Prose repeats its words, so a worker remembers the ids of the words that it has seen and only asks
the tokenizer for new ones. Texts are only cut where the tokenizer splits them in any case: at
single spaces and line ends between other characters. A text with other white space is encoded as
a whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from cardlens.llm.text_arrays import BYTE_VALUES, as_bytes, prefix_sums, ranges, span_hashes

#: Bytes of words and their ids that a worker remembers; ids of further words are looked up each time.
REMEMBERED_BYTES = 48 << 20
#: A letter and the mark that ends a clause. Tokenizers that keep letters and symbols apart split between them.
CLOSINGS = frozenset(chr(c) + mark for c in range(65, 256) if chr(c).isalpha() for mark in ".,;:!?")


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a vocabulary file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes columns of texts to one array of ids and the offsets of each text in it.

    Remembered words lie in arrays, ordered by fingerprint; one is only taken for known if its bytes agree.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_BYTES):
        self.tokenizer = load_tokenizer(path)
        self.remembered = remembered
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.words, self.ends = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)
        together, *apart = self.encode_whole(["So.", "So", "."])
        self.splits_marks = together == sum(apart, [])

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def find(self, words: pa.Array) -> np.ndarray:
        """The number of each remembered word, -1 for others."""
        data, ends = as_bytes(words)
        keys, lengths = _fingerprints(data, ends), np.diff(ends)
        number = np.full(len(keys), -1, np.int64)
        if not len(self.keys):
            return number
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        row = self.rows[at]
        like = np.flatnonzero((self.keys[at] == keys) & (self.ends[row + 1] - self.ends[row] == lengths) & (lengths > 0))
        if len(like):
            row, lengths = row[like], lengths[like]
            differs = data[ranges(ends[like], lengths)] != self.words[ranges(self.ends[row], lengths)]
            same = np.add.reduceat(differs, np.cumsum(lengths) - lengths, dtype=np.int64) == 0
            number[like[same]] = row[same]
        return number

    def _remember(self, words: list[str], ids: np.ndarray, offsets: np.ndarray) -> None:
        data, ends = as_bytes(pa.array(words, pa.large_string()))
        if len(self.words) + len(data) + 4 * len(ids) + 28 * len(offsets) > self.remembered:
            return
        keys = np.concatenate([self.keys, _fingerprints(data, ends)])
        order = np.argsort(keys, kind="stable")
        self.rows = np.concatenate([self.rows, np.arange(len(self.offsets) - 1, len(offsets) - 1, dtype=np.int32)])[order]
        self.keys, self.ids, self.offsets = keys[order], ids, offsets
        self.words, self.ends = np.concatenate([self.words, data]), np.concatenate([self.ends, self.ends[-1] + ends[1:]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the offset of each text (one more than texts)."""
        data, ends = as_bytes(texts)
        begins = np.isin(data, (10, 32))
        for k, text in enumerate(texts.to_pylist()):
            if text and " ".join(text.split()) != text.replace("\n", " "):
                begins[ends[k]:ends[k + 1]] = False
        begins[ends[:-1][ends[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        first = np.searchsorted(starts, ends)
        spans = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))),
                                                 pa.py_buffer(data)).dictionary_encode()
        number = self.find(spans.dictionary)
        ids, offsets = self.ids, self.offsets
        missing = np.flatnonzero(number < 0)
        if len(missing):
            new = spans.dictionary.take(pa.array(missing)).to_pylist()
            closed = [piece for piece in new if piece[-2:] in CLOSINGS] if self.splits_marks else []
            apart = set(closed)
            # Words come before the pieces made of them and a closing mark, whose ids need no tokenizer.
            plain = dict.fromkeys(piece for piece in new if piece not in apart)
            parts = [part for piece in closed for part in (piece[:-1], piece[-1])]
            place = dict(zip(parts, self.find(pa.array(parts, pa.large_string())).tolist(), strict=True))
            plain |= dict.fromkeys(part for part, row in place.items() if row < 0)
            found = self.encode_whole(list(plain))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.concatenate([ids, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))])
            offsets = np.concatenate([offsets, offsets[-1] + np.cumsum(lengths)])
            place |= {piece: len(self.offsets) - 1 + k for k, piece in enumerate(chain(plain, closed))}
            if closed:
                own = np.array([place[part] for part in parts])
                counts = offsets[own + 1] - offsets[own]
                ids = np.concatenate([ids, ids[ranges(offsets[own], counts)]])
                offsets = np.concatenate([offsets, offsets[-1] + np.cumsum(counts)[1::2]])
            number[missing] = [place[piece] for piece in new]
            self._remember([*plain, *closed], ids, offsets)
        number = number[spans.indices.to_numpy()]
        counts = offsets[number + 1] - offsets[number]
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids[ranges(offsets[number], counts)], total[first]


def _fingerprints(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(prefix_sums(BYTE_VALUES[data]), ends[:-1], ends[1:])


@lru_cache(maxsize=2)
def worker_encoder(path: str) -> Encoder:
    """The encoder that a worker keeps from task to task, with the words it remembers."""
    return Encoder(path)
