"""Token ids of whole texts, encoded once per distinct word.

Byte-level BPE splits a text into words before merging, and no word reaches across the
place where white space follows other characters. Texts are cut there, each distinct piece
is encoded once by the tokenizer, and a text's ids are put together from its pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

from feedloom.llm.memory import remember

PIECES = re.compile(r"\s*\S+|\s+")
#: White space for Python's patterns, but not for the tokenizer's.
CONTROL = re.compile(r"[\x1c-\x1f]")
#: A plain word: its line end, its Latin letters and what punctuation follows are merged apart.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-/:-@\[-`{-~"
PLAIN = re.compile(rf"(\n?)( ?[{LETTERS}]+)([{MARKS}]*)")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Codes(dict):
    """Numbers pieces in the order of their first use."""

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        return code


class TextEncoder:
    """Encodes texts with a tokenizer file; remembers at most about ``memo`` pieces."""

    def __init__(self, path: str, memo: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        spell = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: spell.pre_tokenize_str(chr(c))[0][0] for c in range(256)
                         if re.match(rf"[\n {LETTERS}{MARKS}]", chr(c))}
        self.memo = memo
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes()
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, ``end_id`` after each text, and the number of ids per text."""
        if len(self.codes) > self.memo:
            self._forget()
        known, pieces, counts = len(self.codes), [], []
        for text in texts:
            text = text or ""
            own = [text] if CONTROL.search(text) else PIECES.findall(text)
            pieces += own
            counts.append(len(own))
        codes = np.fromiter(map(self.codes.__getitem__, pieces), np.int64, len(pieces))
        if len(self.codes) > known:
            self._learn(list(self.codes)[known:] if known else list(self.codes))
        lengths = np.diff(self.ends)[codes]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        text_ends = bounds[np.cumsum(counts, dtype=np.int64)] if counts else np.zeros(0, np.int64)
        sizes = np.diff(text_ends, prepend=0) + 1
        shift = np.repeat(self.ends[codes] - bounds[:-1], lengths)
        flat = self.ids[shift + np.arange(len(shift))]
        out = np.full(len(flat) + len(counts), end_id, np.uint32)
        keep = np.ones(len(out), bool)
        keep[np.cumsum(sizes) - 1] = False
        out[keep] = flat
        return out, sizes

    def _learn(self, pieces: list[str]) -> None:
        merge, found, others = self.tokenizer.model.tokenize, [], []
        for i, piece in enumerate(pieces):
            plain = PLAIN.fullmatch(piece)
            if plain:
                found.append([t.id for part in plain.groups() if part
                              for t in merge(part.translate(self.spelling))])
            else:
                found.append(None)
                others.append(i)
        whole = self.tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)
        for i, encoded in zip(others, whole):
            found[i] = encoded.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        new = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        self.ids = np.concatenate([self.ids, new])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])


def encoder(path: str) -> TextEncoder:
    """This Python worker's encoder for a tokenizer file."""
    return remember(("tokenizer", path), lambda: TextEncoder(path))


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each hold about ``most`` bytes; none is split."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0)
        cell = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // most
        starts = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
