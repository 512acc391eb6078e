"""SentencePiece encoding and decoding by a batched Viterbi search in numpy.

Texts are split at blanks into words that carry their blank in front, and
every distinct word of a slice is encoded once. All words advance together,
one character per step: hashes of the substrings that end there probe the
sorted hashes of the vocabulary, and the best piece is stored as the
backpointer of that position.

The vocabularies in use are of the byte-pair kind, where a piece is not the
best by a sum of scores: the right encoding is the one that repeated merging
of the best-scored neighbours would give. Exactly one piece can end that
encoding at each position, namely the one that merging would never have
joined with the piece before it. So a step's score is 1 for a piece that may
follow the last piece of the encoding before it, and 0 otherwise, and the ids
are the same as those of the library that the vocabulary was made for.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.llm import text_arrays as ta

BLANK = "▁"
SLICE_BYTES = 2 << 20
_NONE = np.iinfo(np.int64).max
_MEMO = 1 << 20


def default_model() -> str:
    """The vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def _joined_blanks(count: int, sizes: set[int]) -> list[int]:
    """What merging makes of ``count`` blanks, given the sizes of pieces of
    blanks: all these merges rank equal, so the first one possible is next."""
    parts = [1] * count
    while at := [k for k in range(len(parts) - 1) if parts[k] + parts[k + 1] in sizes]:
        parts[at[0] : at[0] + 2] = [parts[at[0]] + parts[at[0] + 1]]
    return parts


def _hashes(codes: np.ndarray) -> ta.SpanHashes:
    return ta.SpanHashes(ta.mix(codes + np.uint64(0x51)))


class Vocabulary:
    """The pieces of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(len(model))
        names = [model.id_to_piece(i) for i in ids]
        kinds = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        self.first_byte = names.index("<0x00>")
        self.size = len(names)
        # Pieces of blanks alone are joined last, whatever surrounds them.
        self.blank = names.index(BLANK)
        runs = {len(n): i for i, n in enumerate(names) if n and not n.strip(BLANK) and not kinds[i]}
        self.runs = [[runs[k] for k in _joined_blanks(n, set(runs))] for n in range(max(runs) + 1)]
        known = {n: i for i, n in enumerate(names) if not kinds[i] and (n.strip(BLANK) or n == BLANK)}
        ranks = {n: int(-model.get_score(i)) for n, i in known.items()}

        size = self.size + 1  # the last stands for characters without a piece
        self.lengths, self.ranks = np.ones(size, np.int64), np.full(size, -1, np.int64)
        self.lefts, self.rights = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self.whole = np.zeros(size, bool)
        self.whole[-1] = True
        pairs, neighbours = {}, set()
        for name, i in known.items():
            self.lengths[i] = len(name)
            neighbours.update(zip(name, name[1:], strict=False))
            for k in range(1, len(name)):
                if name[:k] in known and name[k:] in known:
                    pairs[known[name[:k]] * size + known[name[k:]]] = ranks[name]
            parts = list(name)
            while len(parts) > 1:
                joined = [(ranks.get(a + b, _NONE), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
                rank, k = min(joined)
                if rank == _NONE:
                    break
                last = parts[k], parts[k + 1]
                parts[k : k + 2] = ["".join(last)]
            if len(parts) == 1:
                self.whole[i] = True
                if len(name) > 1:
                    self.ranks[i] = ranks[name]
                    self.lefts[i], self.rights[i] = known[last[0]], known[last[1]]
        self.longest = max(map(len, known))
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        hashes = _hashes(_codes("".join(known)))
        ends = np.cumsum([len(n) for n in known])
        keys = hashes.of(ends - np.array([len(n) for n in known]), ends)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(list(known.values()), np.int64)[order]
        self.neighbours = _codes("".join(a for a, _ in neighbours)), _codes("".join(b for _, b in neighbours))

        spelled = [n.replace(BLANK, " ").encode() for n in names]
        for i in ids:
            if model.is_byte(i):
                spelled[i] = bytes([int(names[i][3:5], 16)])
            elif model.is_control(i) or model.is_unknown(i):
                spelled[i] = b""
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.byte_offsets = np.concatenate(([0], np.cumsum([len(b) for b in spelled])))
        self._make_filters()

    def _make_filters(self) -> None:
        """Large tables that speed the search up."""
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.keys & np.uint64(len(self.seen) - 1)).astype(np.int64)] = True
        self.near = np.zeros(1 << 22, bool)
        self.near[self._beside(*self.neighbours)] = True
        self.memo_keys, self.memo = np.full(_MEMO, -1, np.int64), np.zeros(_MEMO, bool)

    def __getstate__(self) -> dict:
        """Tasks are sent the pieces alone and make the filters themselves."""
        return {k: v for k, v in self.__dict__.items() if k not in ("seen", "near", "memo_keys", "memo")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._make_filters()

    def _beside(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (ta.mix(left << np.uint64(32) | right) & np.uint64(len(self.near) - 1)).astype(np.int64)

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between two pieces alone."""
        pairs = before * (self.size + 1) + piece
        slots = (ta.mix(pairs.view(np.uint64)) & np.uint64(_MEMO - 1)).astype(np.int64)
        new = np.flatnonzero(self.memo_keys[slots] != pairs)
        if len(new):
            keys = np.unique(pairs[new])
            answer = self._border_holds(keys // (self.size + 1), keys % (self.size + 1))
            out = self.memo[slots]
            out[new] = answer[np.searchsorted(keys, pairs[new])]
            at = (ta.mix(keys.view(np.uint64)) & np.uint64(_MEMO - 1)).astype(np.int64)
            at, first = np.unique(at, return_index=True)
            self.memo_keys[at], self.memo[at] = keys[first], answer[first]
            return out
        return self.memo[slots]

    def _border_holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges that made both pieces, latest first. The border
        falls if, at any time, the two symbols beside it would have merged
        before either of them merged with its other neighbour. Of equal
        merges the left one comes first."""
        holds, rows = np.ones(len(a), bool), np.arange(len(a))
        a_until, b_until = np.full(len(a), _NONE), np.full(len(a), _NONE)
        while len(rows):
            pairs = a * (self.size + 1) + b
            at = np.minimum(np.searchsorted(self.pair_keys, pairs), len(self.pair_keys) - 1)
            joins = (self.pair_keys[at] == pairs) & (self.pair_ranks[at] < a_until) & (self.pair_ranks[at] <= b_until)
            holds[rows[joins]] = False
            more = ~joins & ((self.ranks[a] >= 0) | (self.ranks[b] >= 0))
            rows, a, b, a_until, b_until = rows[more], a[more], b[more], a_until[more], b_until[more]
            left = self.ranks[a] > self.ranks[b]
            a_until, b_until = np.where(left, self.ranks[a], a_until), np.where(left, b_until, self.ranks[b])
            a, b = np.where(left, self.rights[a], a), np.where(left, b, self.lefts[b])
        return holds

    def _search(self, codes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of ``codes``, cut at ``borders``, and where each ends."""
        hashes = _hashes(codes)
        starts, sizes = borders[:-1], np.diff(borders)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        still = len(sizes) - np.cumsum(np.bincount(sizes))  # how many are longer than i
        best = np.full(len(codes) + 1, self.size, np.int64)  # the piece that ends at each position
        for step in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
            first = starts[: still[step - 1]]
            ends = first + step
            open_rows = np.arange(len(first))
            for length in range(min(step, self.longest), 0, -1):
                begins = ends[open_rows] - length
                keys = hashes.of(begins, ends[open_rows])
                hit = np.flatnonzero(self.seen[(keys & np.uint64(len(self.seen) - 1)).astype(np.int64)])
                at = np.minimum(np.searchsorted(self.keys, keys[hit]), len(self.keys) - 1)
                same = self.keys[at] == keys[hit]
                hit, found = hit[same], self.key_ids[at[same]]
                right = self.whole[found]
                if length < step:
                    right &= self._may_follow(best[begins[hit]], found)
                hit, found = hit[right], found[right]
                best[ends[open_rows[hit]]] = found
                left = np.ones(len(open_rows), bool)
                left[hit] = False
                open_rows = open_rows[left]
                if not len(open_rows):
                    break
        taken = np.zeros(len(codes) + 1, bool)
        at, start = starts + sizes, starts
        while len(at):
            taken[at] = True
            at = at - self.lengths[best[at]]
            more = at > start
            at, start = at[more], start[more]
        ends = np.flatnonzero(taken)
        return best[ends], ends

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, each with a blank in front, and their offsets."""
        words = pc.binary_join_element_wise(pa.scalar(BLANK, words.type), words, pa.scalar("", words.type))
        bounds = np.concatenate(([0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False)))).astype(np.int64)
        data, offsets = ta.utf8(words)
        codes = _codes(data[offsets[0] : offsets[-1]].tobytes().decode())
        cut = np.ones(len(codes) + 1, bool)
        cut[1:-1] = ~self.near[self._beside(codes[:-1], codes[1:])]  # no piece holds the two characters beside this border
        cut[bounds] = True
        ids, ends = self._search(codes, np.flatnonzero(cut))
        counts = np.ones(len(ids), np.int64)
        lone = np.flatnonzero(ids == self.size)
        if len(lone):  # characters without a piece are spelled in bytes
            points = codes[ends[lone] - 1]
            counts[lone] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
            spelled = points.astype(np.uint32).tobytes().decode("utf-32-le").encode()
            long_ids = np.repeat(ids, counts)
            long_ids[long_ids == self.size] = np.frombuffer(spelled, np.uint8).astype(np.int64) + self.first_byte
            ids = long_ids
        upto = np.concatenate(([0], np.cumsum(counts)))
        return ids.astype(np.int32), upto[np.searchsorted(ends, bounds, side="right")]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array, and the offsets of each text."""
        texts = texts.cast(pa.large_string())
        lists = pc.split_pattern(texts, " ")
        words = lists.flatten().dictionary_encode()
        firsts = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))).astype(np.int64)
        word_ids, word_offsets = self._encode_words(words.dictionary.cast(pa.large_string()))
        which = words.indices.to_numpy()
        ids, word_bounds = _gather(word_ids, word_offsets, which)
        offsets = word_bounds[firsts]
        empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        keep = np.ones(len(ids), bool)
        keep[offsets[:-1][empty]] = False  # an empty text has no ids, not a blank
        # Runs of blanks become the longest pieces of blanks, from the left.
        blank = ids == self.blank
        follows = np.zeros(len(ids), bool)
        follows[1:] = blank[1:] & blank[:-1]
        inner = offsets[:-1][offsets[:-1] < len(ids)]
        follows[inner] = False
        if follows.any():
            heads = np.flatnonzero(blank & ~follows)
            ends = np.flatnonzero(blank & ~np.concatenate((follows[1:], [False]))) + 1
            longest = len(self.runs) - 1
            for head, end in zip(heads[ends - heads > 1], ends[ends - heads > 1], strict=True):
                full, rest = divmod(int(end - head), longest)
                joined = self.runs[longest] * full + self.runs[rest]
                ids[head : head + len(joined)] = joined
                keep[head + len(joined) : end] = False
        return ids[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of ``encode``'s ids, without the blank put in front."""
        data, bounds = _gather(self.bytes, self.byte_offsets, ids)
        ends = bounds[offsets]
        starts = ends[:-1] + ((np.diff(ends) > 0) & (np.append(data, 0)[ends[:-1]] == 32))
        raw = data.tobytes()
        return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts, ends[1:], strict=True)], pa.string())


def _gather(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges of ``values`` named by ``which`` one after another, and the
    offsets of each."""
    sizes = (offsets[1:] - offsets[:-1])[which]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.repeat(offsets[which] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def encoded(docs: DataFrame, model_file: str | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (text and any other columns; of these ``keep``, by default
    all) with token_ids (array of int), n_tokens and
    decoded, the text that the ids decode to.

    A null or empty text has no ids and decodes to an empty text. Decoding
    gives the text back exactly, except that the sign U+2581, which stands for
    a blank inside pieces, comes back as a blank."""
    vocabulary = Vocabulary(model_file or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.released(batches):
            texts = batch.column(0).fill_null("")
            for i, j in ta.slices(ta.utf8(texts)[1], SLICE_BYTES):
                ids, offsets = vocabulary.encode(texts.slice(i, j - i))
                own = batch.slice(i, j - i)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                counts = pa.array(np.diff(offsets), pa.int64())
                columns = [*own.columns[1:], lists, counts, vocabulary.decode(ids, offsets)]
                yield pa.RecordBatch.from_arrays(columns, names)

    added = ["token_ids", "n_tokens", "decoded"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    names = [*kept, *added]
    rows = docs.select(F.col("text").cast("string").alias("_text"), *kept)
    schema = rows.drop("_text").schema.add("token_ids", T.ArrayType(T.IntegerType())).add("n_tokens", "long").add("decoded", "string")
    return rows.mapInArrow(run, schema)
