"""Fast batch encoding with a public tokenizer file.

Byte-level BPE encodes every pre-token on its own, and a single space between
two visible characters always starts a new pre-token.  Texts are therefore cut
there, each distinct chunk is encoded once by the tokenizers library, and the
ids are gathered from a cache.  Texts with other runs of white space, and those
that hold a special token, go to the library whole.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

from loadgate.llm.words import slices

CHARACTERS_AT_ONCE = 1 << 20


def default_tokenizer() -> str:
    """Path of the default byte-level BPE file, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ChunkTable:
    """Ids of chunks by their 64-bit hash, in arrays of a fixed size.

    It holds no texts, so a million chunks take about 50 MB.  Two different chunks share a hash
    less often than once in 10^12 look-ups.
    """

    def __init__(self, bits: int = 21):
        self.mask, self.room = (1 << bits) - 1, (1 << bits) * 5 // 8
        self.hashes = np.zeros(1 << bits, np.int64)  # 0: free
        self.starts = np.zeros(1 << bits, np.int32)
        self.lengths = np.zeros(1 << bits, np.int32)
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's slot; -1 where it is not in the table."""
        slots = hashes & self.mask
        left = np.flatnonzero(self.hashes[slots] != hashes)
        while len(left):
            left = left[self.hashes[slots[left]] != 0] if len(left) else left
            slots[left] = (slots[left] + 1) & self.mask
            left = left[self.hashes[slots[left]] != hashes[left]]
        slots[self.hashes[slots] != hashes] = -1
        return slots

    def append(self, ids: np.ndarray) -> int:
        """Keep ids behind those that are there; returns where they start."""
        start = self.used
        self.used += len(ids)
        while self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[start:self.used] = ids
        return start

    def add(self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Add chunks that are not in the table, each once."""
        self.room -= len(hashes)
        slots, left = hashes & self.mask, np.arange(len(hashes))
        while len(left):
            free = left[self.hashes[slots[left]] == 0]
            self.hashes[slots[free]] = hashes[free]  # of several, the last one gets the slot
            left = left[self.hashes[slots[left]] != hashes[left]]
            slots[left] = (slots[left] + 1) & self.mask
        self.starts[slots], self.lengths[slots] = starts, lengths


class ChunkEncoder:
    """Encodes lists of texts; equal to the library's own ids for any text.

    A special token's name in a text, such as ``<|endoftext|>``, becomes that token, as in the
    library.  With ``spell_special`` it is encoded like other text, so that no text can end a
    document of its own accord.
    """

    _shared: dict[tuple[str, bool], "ChunkEncoder"] = {}

    def __init__(self, path: str, spell_special: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = spell_special
        self.special = [] if spell_special else [
            token.content for token in self.library.get_added_tokens_decoder().values()]
        self.vocabulary = self.library.get_vocab_size()
        self.spaced = np.array([(self.library.id_to_token(i) or "").startswith("\u0120")
                                for i in range(self.vocabulary)])
        self.known = ChunkTable()

    @classmethod
    def of(cls, path: str, spell_special: bool = False) -> "ChunkEncoder":
        """One encoder for each worker process, so its table outlives a task."""
        if (path, spell_special) not in cls._shared:
            cls._shared[path, spell_special] = cls(path, spell_special)
        return cls._shared[path, spell_special]

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks as they stand after a space: where their ids start and how many they are.

        They are encoded as long texts of chunks: only the first id of a chunk holds its space,
        which tells the chunks apart.
        """
        texts = [" " + " ".join(chunks[i:i + 2000]) for i in range(0, len(chunks), 2000)]
        ids = np.concatenate([np.array(x, np.uint32) for x in self._library_ids(texts)])
        first = np.flatnonzero(self.spaced[ids])
        return first + self.known.append(ids), np.diff(first, append=len(ids))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and each text's number of ids."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        parts = [self._encode(texts[part]) for part in slices(sizes, CHARACTERS_AT_ONCE)]
        if len(parts) == 1:
            return parts[0]
        return (np.concatenate([ids for ids, _ in parts] or [np.empty(0, np.uint32)]),
                np.concatenate([counts for _, counts in parts] or [np.empty(0, np.int64)]))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cuts = [text.split(" ") for text in texts]
        heads = [cut.pop(0) for cut in cuts]
        whole = np.array([not head or head[0].isspace() or head[-1].isspace()
                          or any(name in text for name in self.special)
                          for text, head in zip(texts, heads)])
        sizes = np.fromiter(map(len, cuts), np.int64, len(cuts))
        flat, owner = list(chain.from_iterable(cuts)), np.repeat(np.arange(len(texts)), sizes)
        hashes = np.fromiter(map(hash, flat), np.int64, len(flat))
        hashes[hashes == 0] = 1
        slots = self.known.find(hashes)
        new = np.flatnonzero(slots < 0)
        different, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        chunks = [flat[i] for i in new[first].tolist()]
        # chunks with other white space around them are never kept: their texts go to the library
        odd = np.array([not c or c[0].isspace() or c[-1].isspace() for c in chunks], bool)
        whole[owner[new[odd[which]]]] = True
        starts, lengths = self.known.starts[slots].astype(np.int64), self.known.lengths[slots]
        before = self.known.used
        if not odd.all():
            place, count = np.zeros((2, len(chunks)), np.int64)
            place[~odd], count[~odd] = self._learn([c for c, o in zip(chunks, odd.tolist()) if not o])
            starts[new], lengths[new] = place[which], count[which]
        cached = ~whole[owner]
        starts, lengths = starts[cached], lengths[cached]
        ends = np.cumsum(lengths)
        inner_ids = self.known.ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())]
        if self.known.used > before:
            if self.known.room >= len(chunks):
                self.known.add(different[~odd], place[~odd], count[~odd])
            else:  # full: what is new now is rare
                self.known.used = before
        heads = self._library_ids([text if all_of_it else head
                                   for text, head, all_of_it in zip(texts, heads, whole)])
        ends = np.append(0, ends)[np.cumsum(np.append(0, sizes * ~whole))]
        out = []
        for n, head in enumerate(heads):
            out.append(np.array(head, np.uint32))
            out.append(inner_ids[ends[n]:ends[n + 1]])
        counts = np.fromiter(map(len, heads), np.int64, len(heads)) + np.diff(ends)
        return np.concatenate(out), counts
