"""SentencePiece BPE encoding in vectorised merge rounds, and decoding.

A text is cut into words, and the symbols of all words of a batch lie in one flat array.
Each round finds the best-scored pair of every word, merges it from the left, and closes
the gaps, until no word has a pair left that is a piece. Words are encoded once per task.
Only models without text normalisation are supported; ``PieceModel`` checks that.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from facturalake.llm.text_batches import WordIds, bounds, runs, slices

SPACE = "▁"
_NO_PAIR = np.iinfo(np.int64).max
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

# Bytes that form no character become one replacement character each.
codecs.register_error("replace_each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceModel:
    """The pieces, scores and mergeable pairs of a SentencePiece BPE model file."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        kinds = {p.type for p in model.pieces}
        if (model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not (rules.add_dummy_prefix and rules.escape_whitespaces and model.trainer_spec.byte_fallback)
                or kinds - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE} or model.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError(f"{path} is not a BPE model with byte fallback and without normalisation")
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.size = len(model.pieces)
        self.symbols = normal | {c: self.size + i for i, c in enumerate(sorted(set("".join(normal)) - set(normal)))}
        self.other = self.size + len(self.symbols)  # symbols from here on stand for characters of no piece
        self.byte_ids = np.zeros(256, np.int32)
        self.outputs: list[bytes] = []
        for i, p in enumerate(model.pieces):
            if p.type == _BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
            self.outputs.append({_BYTE: lambda s: bytes([int(s[1:-1], 16)]), _CONTROL: lambda s: b"",
                                 _UNKNOWN: lambda s: model.trainer_spec.unk_surface.encode(),
                                 _NORMAL: lambda s: s.replace(SPACE, " ").encode()}[p.type](p.piece))
        self.after_space = [p.type == _NORMAL and p.piece[0] == SPACE for p in model.pieces]
        self.numbers = [str(i) for i in range(self.size)]
        ranks = {s: r for r, s in enumerate(sorted({model.pieces[i].score for i in normal.values()}, reverse=True))}
        pairs = sorted((self.symbols[p[:k]] << 32 | self.symbols[p[k:]], ranks[model.pieces[i].score], i)
                       for p, i in normal.items() for k in range(1, len(p)) if p[:k] in self.symbols and p[k:] in self.symbols)
        self.pair_keys, self.pair_ranks, self.pair_ids = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        # Characters inside no longer piece end a word, as does a space after anything else.
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in normal if len(p) > 1))
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError(f"{path} has pieces that go on after a space")
        self.words = re.compile(f"[{alone}]| *[^ {alone}]+| +") if alone else re.compile(" *[^ ]+| +")
        self.letters = np.full(0x110000, -1, np.int64)
        for s, i in self.symbols.items():
            if len(s) == 1:
                self.letters[ord(s)] = i
        self.letters[ord(" ")] = self.letters[ord(SPACE)]

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (lower merges first) and merged symbol of each pair; rank ``_NO_PAIR`` if it is no piece."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = self.pair_keys[at] == keys
        return np.where(known, self.pair_ranks[at], _NO_PAIR), self.pair_ids[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words one after another, and the number of ids of each."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        symbols = self.letters[codes]
        symbols = np.where(symbols < 0, self.other + codes, symbols)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks, merged = self.ranked(symbols, word)
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(ranks, first)
            live = np.repeat(best < _NO_PAIR, sizes)
            if not live.all():  # words without a pair are finished
                done.append((word[~live], symbols[~live]))
                symbols, word, ranks, merged = symbols[live], word[live], ranks[live], merged[live]
                best, sizes = (x[best < _NO_PAIR] for x in (best, sizes))
                if not len(symbols):
                    break
            at = self.chosen(symbols, word, ranks, merged, np.repeat(best, sizes))
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, word, ranks, merged, changed = (x[keep] for x in (symbols, word, ranks, merged, changed))
            near = np.flatnonzero(changed | np.append(changed[1:], False))
            ranks[near], merged[near] = self.ranked(symbols, word, near)
        order = np.argsort(np.concatenate([w for w, _ in done] or [word]), kind="stable")
        word = np.concatenate([w for w, _ in done] or [word])[order]
        symbols = np.concatenate([s for _, s in done] or [symbols])[order]
        return self.with_bytes(symbols, word, len(words))

    def ranked(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pairs that begin at the given places, or everywhere."""
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        ranks, merged = self.pairs(symbols[at], symbols[after])
        return np.where((after > at) & (word[at] == word[after]), ranks, _NO_PAIR), merged

    def chosen(self, symbols: np.ndarray, word: np.ndarray, ranks: np.ndarray, merged: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Places to merge now: each word's best pairs from the left, up to one that opens a pair as good or better."""
        hits = np.flatnonzero(ranks == best)
        run = np.concatenate([[True], (hits[1:] != hits[:-1] + 1) | (word[hits[1:]] != word[hits[:-1]])])
        begins = np.flatnonzero(run)
        hits = hits[(np.arange(len(hits)) - np.repeat(begins, np.diff(np.append(begins, len(hits))))) % 2 == 0]
        if len(hits) < 2 or not (word[hits[1:]] == word[hits[:-1]]).any():
            return hits
        own, limit = word[hits], ranks[hits]
        left, right = np.maximum(hits - 1, 0), np.minimum(hits + 2, len(symbols) - 1)
        beside = np.concatenate([[False], hits[1:] == hits[:-1] + 2])
        before = np.where(beside, merged[np.maximum(hits - 2, 0)], symbols[left])
        opens = ((hits > 0) & (word[left] == own) & (self.pairs(before, merged[hits])[0] <= limit)
                 | (hits + 2 < len(symbols)) & (word[right] == own) & (self.pairs(merged[hits], symbols[right])[0] <= limit))
        earlier = np.cumsum(opens) - opens
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        return hits[earlier == np.repeat(earlier[first], np.diff(np.append(first, len(own))))]

    def with_bytes(self, symbols: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Final ids: characters that are no piece become the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if len(odd):
            letters = {i: s for s, i in self.symbols.items() if i >= self.size}
            kinds, which = np.unique(symbols[odd], return_inverse=True)
            texts = [(letters.get(int(k)) or chr(int(k) - self.other)).encode("utf-8", "replace") for k in kinds]
            sizes = np.ones(len(symbols), np.int64)
            sizes[odd] = np.array([len(t) for t in texts])[which]
            places = bounds(sizes)
            symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
            flat, starts = np.frombuffer(b"".join(texts), np.uint8), bounds(np.array([len(t) for t in texts]))
            symbols[runs(places[odd], sizes[odd])] = self.byte_ids[flat[runs(starts[which], sizes[odd])]]
        return symbols.astype(np.int32), np.bincount(word, minlength=n_words)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids: pieces joined, without the space put before the first word."""
        text = b"".join(map(self.outputs.__getitem__, ids.tolist()))
        first = next((i for i in ids.tolist() if self.outputs[i]), None)
        if first is not None and self.after_space[first]:
            text = text[1:]
        return text.decode("utf-8", "replace_each_byte")


@lru_cache(maxsize=2)
def task_words(path: str) -> tuple[PieceModel, WordIds]:
    """The model and the encoded words of this Python worker."""
    model = PieceModel(path)
    return model, WordIds(model.encode_words)


def encode(text: Column, model_path: str) -> Column:
    """array<int>: the ids of each text, without begin and end ids; null and empty texts have none.

    ``model_path`` must be readable at the same place on every executor.
    """

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        model, store = task_words(model_path)
        values, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for texts in slices(column):
            words = [model.words.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
            found, sizes = store.lookup([w for own in words for w in own])
            ends = bounds(sizes)[bounds(np.array([len(own) for own in words]))]
            values.append(found)
            lengths.append(np.diff(ends))
        offsets = bounds(np.concatenate(lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))

    return ids(text)


def id_arrays(column: pa.Array) -> list[np.ndarray]:
    """The lists of a column of ids as numpy arrays, null as an empty one."""
    values, offsets = np.asarray(column.values), np.asarray(column.offsets)
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def decode(ids: Column, model_path: str) -> Column:
    """string: the text that each list of ids stands for; null and empty lists give an empty text."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        model = task_words(model_path)[0]
        return pa.array([model.decode(own) for own in id_arrays(column)], pa.string())

    return text(ids)


def round_trip_digest(ids: Column, model_path: str) -> Column:
    """struct<n_tokens bigint, ids_sha256 string, decoded_sha256 string> of each list of ids.

    The digests are of the decimal ids joined by commas and of the decoded text in UTF-8.
    """

    @F.arrow_udf("struct<n_tokens bigint, ids_sha256 string, decoded_sha256 string>")
    def digest(column: pa.Array) -> pa.Array:
        model, rows = task_words(model_path)[0], []
        for own in id_arrays(column):
            joined = ",".join(map(model.numbers.__getitem__, own.tolist()))
            rows.append((len(own), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(model.decode(own).encode()).hexdigest()))
        counts, one, two = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(one, pa.string()), pa.array(two, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(ids)
