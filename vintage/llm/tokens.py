"""Token ids of whole texts, tokenised inside Spark tasks."""

from __future__ import annotations

import os

import numpy as np

#: Words whose ids one worker remembers; the frequent ones come early.
REMEMBERED = 1_500_000


class ChunkTokenizer:
    """A tokenizer that remembers the ids of words.

    For a vocabulary that drops white space before it merges and ignores case, the
    ids of a text are those of its blank-separated chunks in a row, and most chunks
    of a corpus occur again and again.
    """

    _open: dict[str, ChunkTokenizer] = {}

    def __init__(self, description: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_word[i] = token.endswith("</w>")
        self.known: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, description: str) -> ChunkTokenizer:
        """One per worker process, whatever number of tasks it runs."""
        if description not in cls._open:
            cls._open[description] = cls(description)
        return cls._open[description]

    def ids(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
        chunks = text.lower().replace(b"\n", b" ").split(b" ")
        known = self.known
        new = set(chunks).difference(known)
        if not new:
            return b"".join(map(known.__getitem__, chunks))
        found = self._encode(new)
        if len(known) < REMEMBERED:
            known.update(found)
            return b"".join(map(known.__getitem__, chunks))
        return b"".join([found[c] if c in found else known[c] for c in chunks])

    def _encode(self, chunks: set[bytes]) -> dict[bytes, bytes]:
        """Ids per chunk.  A word is looked up or merged without the stop that follows it."""
        found, stems, others = {}, {}, []
        for chunk in chunks:
            stem, stop = (chunk[:-1], chunk[-1:]) if chunk[-1:] in (b".", b",") else (chunk, b"")
            if stem.decode().isalpha():
                stems[chunk] = stem, stop
            else:
                others.append(chunk)
        for chunk, encoding in zip(others, self._batch(others)):
            found[chunk] = np.array(encoding.ids, dtype="<u4").tobytes()
        known = self.known
        fresh = list({stem for stem, _ in stems.values()}.difference(known))
        merged = dict(zip(fresh, self._words(fresh)))
        stops = {b"": b"", **{s: self._batch([s])[0].ids[0].to_bytes(4, "little") for s in {t for _, t in stems.values()} if s}}
        for chunk, (stem, stop) in stems.items():
            found[chunk] = (merged[stem] if stem in merged else known[stem]) + stops[stop]
        return found

    def _batch(self, chunks: list[bytes]) -> list:
        return self.tokenizer.encode_batch_fast([c.decode() for c in chunks], add_special_tokens=False)

    def _words(self, stems: list[bytes]) -> list[bytes]:
        """Ids of purely alphabetic words, merged in one call and cut at the word ends."""
        if not stems:
            return []
        ids = np.array(self.tokenizer.encode(b" ".join(stems).decode(), add_special_tokens=False).ids, dtype="<u4")
        cuts = np.flatnonzero(self.ends_word[ids]) + 1
        if len(cuts) != len(stems):
            return [np.array(e.ids, dtype="<u4").tobytes() for e in self._batch(stems)]
        data, starts = ids.tobytes(), [0, *(4 * cuts).tolist()]
        return [data[a:b] for a, b in zip(starts, starts[1:])]
