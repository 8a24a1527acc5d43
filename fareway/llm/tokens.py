"""Token ids of whole texts by a public tokenizer file, with repeated words encoded once.

The tokenizers meant here split a text at spaces, between a word and the
punctuation after it, and around digits before they merge anything. So a text's
ids are the ids of such pieces on end. Pieces repeat far more often than texts do:
each worker looks them up in a table of fixed size, all pieces of a slice at once,
and has the tokenizer encode only the others.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareway.llm.words import hash_runs, text_bytes

SLOTS, WIDTH = 1 << 21, 8
_GAP, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[33:127] = _MARK
_KIND[[ord(c) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = _LETTER
_KIND[[ord(c) for c in "0123456789"]] = _DIGIT
_KIND[[ord(" "), ord("\n")]] = _GAP
_encoders: dict[str, Encoder] = {}


class Encoder:
    """Encodes the texts of an Arrow array; keeps ids of up to ``SLOTS`` pieces."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keys = np.zeros(SLOTS, np.uint64)
        self.sizes = np.zeros(SLOTS, np.uint8)
        self.ids = np.zeros((SLOTS, WIDTH), np.min_scalar_type(len(self.ends_word)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and where each text starts in them; a null text has none."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        starts, ends = _pieces(data, offsets)
        hashes, index, inverse = _distinct(hash_runs(data, starts, ends))
        flat, first = self._look_up(data, hashes, starts[index], ends[index])
        sizes = np.diff(first)[inverse]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = flat[np.repeat(first[inverse] - total[:-1], sizes) + np.arange(total[-1])]
        return self._with_special(texts, ids, total[np.searchsorted(starts, offsets)])

    def _look_up(self, data, hashes, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces on end, and where each piece starts in them."""
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        known = (self.keys[slots] == hashes) & (self.sizes[slots] > 0)
        sizes, new = np.where(known, self.sizes[slots], 0).astype(np.int64), np.flatnonzero(~known)
        rows = self.ids[slots]
        fresh, sizes[new] = self._ask(data, starts[new], ends[new])
        first = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.zeros(first[-1], np.uint32)
        kept = np.where(known, sizes, 0)
        inner = _inner(kept)
        flat[np.repeat(first[:-1], kept) + inner] = rows[np.repeat(np.arange(len(kept)), kept), inner]
        if len(new):
            flat[np.repeat(first[new], sizes[new]) + _inner(sizes[new])] = fresh
            short = new[(sizes[new] <= WIDTH) & (sizes[new] > 0)]
            short = short[np.unique(slots[short], return_index=True)[1]]
            self.keys[slots[short]], self.sizes[slots[short]] = hashes[short], sizes[short]
            inner = _inner(sizes[short])
            self.ids[np.repeat(slots[short], sizes[short]), inner] = flat[np.repeat(first[short], sizes[short]) + inner]
        return flat, first

    def _ask(self, data, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Have the tokenizer encode pieces; their ids on end, and how many each has.

        Plain words go in one call, as each ends in its own last id.
        """
        pieces = [data[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        plain = np.array([piece.isalpha() for piece in pieces], bool)
        joined = " ".join(piece for piece, alone in zip(pieces, plain.tolist(), strict=True) if alone)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        cuts = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else np.zeros(0, np.int64)
        if len(cuts) != plain.sum():
            plain[:], ids, cuts = False, ids[:0], cuts[:0]
        rest = np.flatnonzero(~plain)
        others = [x.ids for x in self.tokenizer.encode_batch_fast([pieces[i] for i in rest.tolist()], add_special_tokens=False)]
        sizes = np.zeros(len(pieces), np.int64)
        sizes[plain], sizes[rest] = np.diff(cuts, prepend=0), [len(x) for x in others]
        flat = np.zeros(sizes.sum(), np.uint32)
        from_plain = np.repeat(plain, sizes)
        flat[from_plain], flat[~from_plain] = ids, [i for x in others for i in x]
        return flat, sizes

    def _with_special(self, texts, ids, first) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that spell out a special token whole, as pieces would take it apart."""
        odd = np.zeros(len(texts), bool)
        for token in self.special:
            odd |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        if not odd.any():
            return ids, first
        parts = [ids[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        for i in np.flatnonzero(odd):
            parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, a place of each, and the number of every hash among them."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(hashes)]
    number = np.zeros(len(hashes), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], order[new], number


def _inner(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for every run of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces start and end: at spaces, at ends of texts, and after ASCII words and digits."""
    kind = _KIND[data]
    accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    kind[1:][accented] = _LETTER  # the second byte of a letter from À to ÿ
    before, here = kind[:-1], kind[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[1:-1] |= (before == _GAP) | (here == _GAP)
    cut[1:-1] |= ((before == _LETTER) | (before == _DIGIT)) & (here != _OTHER) & ((before != here) | (here == _DIGIT))
    edges = np.flatnonzero(cut)
    full = kind[edges[:-1]] != _GAP
    return edges[:-1][full], edges[1:][full]


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file that every executor can read."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
