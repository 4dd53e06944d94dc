"""Token ids of whole texts from a public tokenizer file, with the ids of known words kept between texts.

Both kinds of tokenizer split a text into units, such as a word with the space before it, and encode each on its own. Texts
are cut at places where a unit always ends. A worker looks up all pieces of a call at once, by numbers that hold their
bytes, and gives the library only the new ones, which is several times faster than encoding running text and gives the same ids.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core

KNOWN = 1 << 20  # pieces kept by one worker before it drops the rare ones
NAMED = 23  # bytes of the longest piece that is looked up later; longer ones are encoded once for each call
SPREAD = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)[:, None]

SOLID, LETTER, MARK = 1, 2, 4


def _kinds() -> bytes:
    """What each byte of a text is for cutting it; solid ones begin no white space, others may."""
    kinds = np.zeros(256, np.uint8)
    kinds[[*range(33, 127), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = SOLID
    for byte in range(33, 127):
        if chr(byte).isalpha():
            kinds[byte] |= LETTER
        elif not chr(byte).isdigit() and chr(byte) != "'":  # an apostrophe may belong to the word before it
            kinds[byte] |= MARK
    return kinds.tobytes()


KINDS = _kinds()


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places of several ranges in a row, each given by its first place and length."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))


def _names(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each piece of ``data`` as three numbers that hold its bytes and its length; all are 0 for one longer than NAMED."""
    padded = data + bytes(24)
    words, out = np.ndarray(len(data) + 17, "<u8", padded, strides=(1,)), np.zeros((3, len(starts)), np.uint64)
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    out[0] = words[starts] & masks[np.minimum(sizes, 8)]
    for k in (1, 2):
        more = np.flatnonzero(sizes > 8 * k)
        out[k, more] = words[np.minimum(starts[more] + 8 * k, len(data))] & masks[np.minimum(sizes[more] - 8 * k, 8)]
    out[2] |= sizes.astype(np.uint64) << np.uint64(56)
    out[:, sizes > NAMED] = 0
    return out


def _hashes(names: np.ndarray) -> np.ndarray:
    out = (names * SPREAD).sum(axis=0, dtype=np.uint64)
    return out ^ (out >> np.uint64(32))


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it shows, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in shown)}


BYTE_LETTERS = _byte_letters()


class Encoder:
    """Encodes texts with the tokenizer in ``path``; strings of its special tokens count as its file says."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._model = self._library.model
        probe = [self._library.encode(t, add_special_tokens=False).ids for t in ("a", " a", " A")]
        self._drops_spaces = probe[0] == probe[1]
        self._lowers = self._drops_spaces and probe[1] == probe[2]
        self._lead = "" if self._drops_spaces else chr(BYTE_LETTERS[ord(" ")])
        units = self._library.pre_tokenizer.pre_tokenize_str("a.\nb") if self._library.pre_tokenizer else []
        self._cuts_lines = not self._drops_spaces and chr(BYTE_LETTERS[ord("\n")]) in [u for u, _ in units]
        added = [t.content.encode() for t in self._library.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(map(re.escape, added)) or b"(?!)")
        self._clear()

    def _clear(self) -> None:
        self._old, self._recent = pd.Index([], "uint64"), pd.Index([], "uint64")  # hashes of all entries, the latest apart
        self._index, self._flat = np.zeros((0, 3), np.uint64), np.zeros(0, np.uint32)  # the name of each entry, all ids
        self._start, self._size, self._uses = np.zeros((3, 0), np.int64)

    def _forget_rare(self) -> None:
        """Keep the pieces that were met most often since the last time, half of KNOWN at most and none met only once."""
        often = np.argsort(-self._uses, kind="stable")[:KNOWN // 2]
        often = often[(self._uses[often] > 1) & (self._index[often, 2] > 0)]
        names, sizes, flat = self._index[often].T, self._size[often], self._flat[ranges(self._start[often], self._size[often])]
        self._clear()
        self._keep(names, flat, sizes)

    def _keep(self, names: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """New entries for ``ids``, of which each entry takes as many as ``sizes`` says."""
        at, hashes = len(self._size) + np.arange(len(sizes)), _hashes(names)
        unnamed = (names[2] == 0) | pd.Index(hashes).duplicated() | (self._old.get_indexer(hashes) >= 0) | (self._recent.get_indexer(hashes) >= 0)
        if unnamed.any():  # a name that no piece has
            names = np.where(unnamed, np.stack([at + 1, 0 * at, 0 * at]).astype(np.uint64), names)
            hashes = _hashes(names)
        self._start = np.concatenate((self._start, len(self._flat) + np.cumsum(sizes) - sizes))
        self._flat, self._size = np.concatenate((self._flat, ids)), np.concatenate((self._size, sizes))
        self._index, self._uses = np.concatenate((self._index, names.T)), np.concatenate((self._uses, np.zeros(len(sizes), np.int64)))
        self._recent = self._recent.append(pd.Index(hashes))
        if 4 * len(self._recent) > len(self._old):
            self._old, self._recent = self._old.append(self._recent), self._recent[:0]
        return at

    def _find(self, names: np.ndarray) -> np.ndarray:
        """The entry of each piece, -1 if it has none."""
        hashes = _hashes(names)
        at = self._old.get_indexer(hashes)
        rest = np.flatnonzero(at < 0)
        recent = self._recent.get_indexer(hashes[rest])
        at[rest] = np.where(recent < 0, -1, recent + len(self._old))
        found = np.flatnonzero(at >= 0)
        for own, wanted in zip(self._index.T, names):
            at[found[own[at[found]] != wanted[found]]] = -1
            found = found[at[found] >= 0]
        return at

    def _cuts(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        """Places in the texts of ``data`` where a unit ends whatever stands around it; each text begins with one.

        A space belongs to the word after it. Longer white space is cut before its last space and at its start only.
        """
        raw, kinds = np.frombuffer(data, np.uint8), np.frombuffer(data.translate(KINDS), np.uint8)
        solid, cut = (kinds & SOLID).view(bool), np.zeros(len(raw) + 1, bool)
        before, after = np.concatenate(([True], solid[:-1])), np.concatenate((solid[1:], [False]))
        before[starts], after[starts[1:] - 1] = True, False
        cut[:-1] = (raw == 32) & (before | after)
        cut[1:-1] |= ((kinds[:-1] & LETTER) != 0) & ((kinds[1:] & MARK) != 0)
        if not self._drops_spaces:  # accented Latin letters, U+00C0 to U+017F without the two signs among them, end a unit too
            marks = np.flatnonzero((kinds[2:] & MARK != 0) & (raw[1:-1] > 127)) + 2
            first, second = raw[marks - 2], raw[marks - 1]
            cut[marks[(first >= 0xC3) & (first <= 0xC5) & ((first != 0xC3) | (second != 0x97) & (second != 0xB7))]] = True
        if self._cuts_lines:
            lines = np.flatnonzero((raw == 10) & before)
            cut[lines] = True
            cut[lines[after[lines]] + 1] = True
        for found in self._added.finditer(data):
            cut[max(0, found.start() - 1):found.end() + 1] = False
        cut[starts], cut[-1] = True, True
        return np.flatnonzero(cut)

    def _common(self, piece: str) -> str:
        """The form under which a tokenizer that drops spaces and case knows a word."""
        word = piece.removeprefix(" ")
        if not word.isalpha():
            return piece
        low = word.lower() if self._lowers and "Σ" not in word else word
        same = low.isascii() or unicodedata.is_normalized("NFC", word) and unicodedata.is_normalized("NFC", low)
        return " " + (low if same else word)

    def _ids(self, piece: str) -> list[int]:
        """Encode one piece; plain letters are one unit for the model, anything else goes through the whole library."""
        word = piece.removeprefix(" ")
        if word.isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word)) and not (self._lowers and word != word.lower()):
            text = word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)
            return [t.id for t in self._model.tokenize(text if len(word) == len(piece) else self._lead + text)]
        return self._library.encode(piece, add_special_tokens=False).ids

    def _learn(self, pieces: list[str], names: np.ndarray) -> np.ndarray:
        """The entries of pieces that are not known yet."""
        if self._drops_spaces:
            common = list(map(self._common, pieces))
            place = {form: k for k, form in enumerate(dict.fromkeys(common))}
            parts = [form.encode() for form in place]
            sizes = np.array([len(part) for part in parts])
            forms = _names(b"".join(parts), np.cumsum(sizes) - sizes, sizes)
            at = self._find(forms)
            new = np.flatnonzero(at < 0)
            at[new] = self._encoded([form for form, known in zip(place, at >= 0) if not known], forms[:, new])
            at = at[[place[form] for form in common]]
            other = np.flatnonzero([form != piece for form, piece in zip(common, pieces)])
            sizes = self._size[at[other]]
            at[other] = self._keep(names[:, other], self._flat[ranges(self._start[at[other]], sizes)], sizes)
            return at
        return self._encoded(pieces, names)

    def _encoded(self, pieces: list[str], names: np.ndarray) -> np.ndarray:
        found = list(map(self._ids, pieces))
        return self._keep(names, np.array(list(chain.from_iterable(found)), np.uint32), np.array(list(map(len, found)), np.int64))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text); a null text has none."""
        if len(self._size) > KNOWN:
            self._forget_rare()
        parts = [(text or "").encode() for text in texts]
        data, ends = b"".join(parts), np.cumsum([len(part) for part in parts], dtype=np.int64)
        if not data:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        if self._drops_spaces:
            data = data.replace(b"\n", b" ")
        cuts = self._cuts(data, np.unique(np.concatenate(([0], ends[ends < len(data)]))))
        names = _names(data, cuts[:-1], np.diff(cuts))
        at = self._find(names)
        new = np.flatnonzero(at < 0)
        if len(new):
            pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).take(pa.array(new)).dictionary_encode()
            which = pieces.indices.to_numpy()
            first = new[np.unique(which, return_index=True)[1]]
            at[new] = self._learn(pieces.dictionary.to_pylist(), names[:, first])[which]
        self._uses[at] += 1
        sizes = self._size[at]
        before = np.concatenate(([0], np.cumsum(sizes)))
        return self._flat[ranges(self._start[at], sizes)], np.diff(before[np.searchsorted(cuts, ends)], prepend=0)

    def encode_with_end(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, with the id ``end`` after each text."""
        ids, lengths = self.encode(texts)
        return np.insert(ids, np.cumsum(lengths), np.uint32(end)), lengths + 1


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's own encoder for a tokenizer file; it lives as long as the worker."""
    return Encoder(path)
