"""SentencePiece encoding with seeded merge dropout, and the decoding that undoes it."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .units import REMEMBERED, find_units
from .words import mix, slices, text_buffers

_BLANK = "▁"
#: Stands for a U+2581 of the text itself; a lone surrogate cannot occur in UTF-8.
_LITERAL = "\ud800"
_MASK = (1 << 64) - 1
#: Stands for two parts that make no piece.
_NO_RANK = 1 << 31
#: Texts up to these sizes are merged side by side, each class on its own.
_WIDTHS = (8, 16, 32)
#: Texts that are merged side by side at once, and bytes of text that are cut at once.
_ROWS, _SLICE = 1 << 14, 1 << 19


def _skipped(keys: np.ndarray, turn: np.ndarray | int, dropout: float) -> np.ndarray:
    """Whether each key skips the merge that comes up at its given turn."""
    x = (keys ^ np.asarray(turn + 1, np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32) < np.uint64(int(dropout * (1 << 32)))


def skip_patterns(keys: np.ndarray, sizes: np.ndarray, dropout: float) -> np.ndarray:
    """A hash of the turns at which each key skips a merge, in a text of the given number of characters.

    Texts with equal patterns are cut alike. A text of ``n`` characters has at most ``n - 1`` merges,
    so after ``s`` skips no turn from ``n - 1 + s`` on comes up. Texts too long to be
    merged side by side hardly ever share a pattern and get their key.
    """
    found = np.where(sizes > _WIDTHS[-1], keys, np.uint64(0))
    row = np.flatnonzero((sizes > 1) & (sizes <= _WIDTHS[-1]))
    own, left, turn = keys[row], sizes[row] - 1, 0
    while len(row):
        skips = _skipped(own, turn, dropout)
        found[row[skips]] = mix(found[row[skips]] + np.uint64(turn + 1))
        left = left - ~skips
        # a text has fewer than three candidates a character
        going = (left > 0) & (turn < 3 * _WIDTHS[-1])
        row, own, left, turn = row[going], own[going], left[going], turn + 1
    return found


class PieceModel:
    """Pieces of a BPE model: their ids, merge order and bytes."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        size = model.get_piece_size()
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        texts: list[bytes] = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                texts.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                self.ids[piece] = i
                texts.append(piece.replace(_BLANK, " ").encode())
        #: Pieces in the order in which merges make them, and each one's place there.
        self.merged = sorted(self.ids, key=lambda piece: -model.get_score(self.ids[piece]))
        self.ranks = {piece: rank << 32 for rank, piece in enumerate(self.merged)}
        self.joined = np.zeros((256, 256), bool)
        for piece in self.ids:
            own = np.frombuffer(piece.replace(_BLANK, " ").encode(), np.uint8)
            self.joined[own[:-1], own[1:]] = True
        #: The piece that each character is by itself, or -1.
        self.single = np.full(0x110000, -1, np.int64)
        made: dict[int, int] = {}
        self.base = size + 1
        for rank, piece in enumerate(self.merged):
            if len(piece) == 1:
                self.single[ord(piece)] = self.ids[piece]
            for i in range(1, len(piece)):
                left, right = self.ids.get(piece[:i]), self.ids.get(piece[i:])
                if left is not None and right is not None:
                    made[left * self.base + right + 1] = rank
        #: Pairs of pieces that make a piece, sorted, and the rank of each one's merge.
        self.pairs = np.array([*sorted(made), 1 << 62])
        self.pair_ranks = np.array([made.get(pair, _NO_RANK) for pair in self.pairs.tolist()])
        self.merged_ids = np.array([self.ids[piece] for piece in self.merged])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.array([len(x) for x in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, text: str, key: int, dropout: float) -> list[int]:
        """Merge the text's characters by score, skipping merges that the key picks.

        Each merge that comes up on the agenda is skipped if the hash of the key
        and the merge's turn falls below ``dropout``. Blanks come as ``U+2581``.
        Characters without a piece are spelled as bytes.
        """
        ranks, merged = self.ranks, self.merged
        parts: list[str | None] = list(text)
        n = len(parts)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        # an agenda entry is the rank of the merged piece and the place of its left part
        agenda = [ranks[pair] + i for i in range(n - 1) if (pair := text[i : i + 2]) in ranks]
        heapify(agenda)
        skipped_below, turn = int(dropout * (1 << 32)), 0
        while agenda:
            entry = heappop(agenda)
            i = entry & 0xFFFFFFFF
            left, j, pair = parts[i], after[i], merged[entry >> 32]
            if left is None or j >= n or left + parts[j] != pair:
                continue
            if skipped_below:
                turn += 1
                x = ((key ^ turn * 0xD6E8FEB86659FD93 & _MASK) * 0x9E3779B97F4A7C15) & _MASK
                if ((x ^ x >> 29) * 0xBF58476D1CE4E5B9 & _MASK) >> 32 < skipped_below:
                    continue
            parts[i], parts[j] = pair, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (joined := pair + parts[k]) in ranks:
                    heappush(agenda, ranks[joined] + i)
            h = before[i]
            if h >= 0 and (joined := parts[h] + pair) in ranks:
                heappush(agenda, ranks[joined] + h)
        ids = self.ids
        out: list[int] = []
        for part in parts:
            if part is not None:
                if part in ids:
                    out.append(ids[part])
                else:
                    own = part.replace(_LITERAL, _BLANK)
                    out.extend(self.byte_ids[b] for b in own.encode())
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of two parts; -1 stands for no part."""
        pair = left * self.base + right + 1
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], _NO_RANK)

    def _encode_side_by_side(self, part: np.ndarray, keys: np.ndarray, dropout: float) -> list[bytes]:
        """What ``encode`` gives for each row of single-character pieces.

        Rows are filled up with -1, and the last column is empty. Each step takes the first
        candidate off every row's agenda.
        """
        n, width = part.shape
        places = np.arange(width)
        after, before = (np.tile(x, (n, 1)) for x in (np.minimum(places + 1, width - 1), places - 1))
        agenda = np.full((n, width), _NO_RANK)
        agenda[:, :-1] = self._rank(part[:, :-1], part[:, 1:])
        row, turn = np.arange(n), 0
        while True:
            open_rows = agenda[row]
            i = open_rows.argmin(axis=1)
            rank = open_rows[np.arange(len(row)), i]
            some = rank < _NO_RANK
            row, i, rank = row[some], i[some], rank[some]
            if not len(row):
                break
            agenda[row, i] = _NO_RANK
            taken = ~_skipped(keys[row], turn, dropout)
            turn += 1
            r, i = row[taken], i[taken]
            j = after[r, i]
            h, k = before[r, i], after[r, j]
            whole = self.merged_ids[rank[taken]]
            part[r, i], part[r, j], agenda[r, j] = whole, -1, _NO_RANK
            after[r, i], before[r, k] = k, i
            agenda[r, i] = self._rank(whole, part[r, k])
            agenda[r, h] = self._rank(part[r, h], whole)
        kept = part >= 0
        ids = part[kept].astype(np.int32).tobytes()
        ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_all(self, texts: list[str], keys: np.ndarray, dropout: float) -> list[bytes]:
        """What ``encode`` gives for each non-empty text and its key, as bytes of 32-bit ids.

        Short texts are merged side by side; long ones and those with characters that have
        no piece are merged one by one.
        """
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(sizes) - sizes
        single = self.single[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        known = np.minimum.reduceat(single, starts) >= 0
        found = [b""] * len(texts)
        shortest = 1
        for width in _WIDTHS:
            fitting = np.flatnonzero(known & (sizes >= shortest) & (sizes <= width))
            places = np.arange(width + 1)
            for chosen in (fitting[at : at + _ROWS] for at in range(0, len(fitting), _ROWS)):
                inside = places < sizes[chosen, None]
                part = np.full(inside.shape, -1)
                part[inside] = single[(starts[chosen, None] + places)[inside]]
                for i, ids in zip(chosen.tolist(), self._encode_side_by_side(part, keys[chosen], dropout), strict=True):
                    found[i] = ids
            shortest = width + 1
        for i in np.flatnonzero(~known | (sizes >= shortest)).tolist():
            found[i] = array("i", self.encode(texts[i], int(keys[i]), dropout)).tobytes()
        return found

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of the texts whose ids lie between the bounds."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        flat = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        offsets = np.append(0, ends)[bounds]
        data = self.text[flat]
        # the blank that encoding puts before each text
        keep = np.ones(len(data), bool)
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        keep[filled] = False
        return data[keep], offsets - np.searchsorted(filled, offsets)


class RememberedIds:
    """Ids of distinct texts, kept by a worker from batch to batch.

    They lie in arrays, as hundreds of thousands of small objects would take many times the room.
    """

    def __init__(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._starts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.int32)

    def look_up(self, keys: np.ndarray, make: Callable[[np.ndarray], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all keys put together, and where those of each key end.

        ``make`` gets the positions of one instance of each key not met before.
        """
        distinct, at, place = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) > REMEMBERED:
            self.__init__()
        new = ~np.isin(distinct, self._keys, assume_unique=True)
        if new.any():
            made = make(at[new])
            sizes = np.fromiter(map(len, made), np.int64, len(made)) // 4
            starts = len(self._ids) + np.cumsum(sizes) - sizes
            self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(made), np.int32)])
            order = np.argsort(together := np.concatenate([self._keys, distinct[new]]), kind="stable")
            self._keys = together[order]
            self._starts = np.concatenate([self._starts, starts])[order]
            self._sizes = np.concatenate([self._sizes, sizes.astype(np.int32)])[order]
        own = np.searchsorted(self._keys, distinct)[place]
        sizes = self._sizes[own].astype(np.int64)
        ends = np.cumsum(sizes)
        flat = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[own] - ends + sizes, sizes)
        return self._ids[flat], ends


_workers: dict[int, tuple[PieceModel, dict]] = {}


def _model(content: bytes) -> tuple[PieceModel, dict]:
    key = hash(content)
    if key not in _workers:
        _workers[key] = PieceModel(content), {}
    return _workers[key]


def encode_pieces(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts to piece ids, with merge dropout.

    With ``dropout=0`` the ids are those of the sentencepiece library. Otherwise a
    merge is skipped when a hash of the seed, the document's id, the word's place in it
    and the merge's turn falls below ``dropout``. So every occurrence of a word draws its
    own merges, while a rerun gives the same ids; occurrences that draw the same are
    cut once. All ids decode to the text itself.

    Returns the columns of ``docs`` and ``piece_ids`` (array of int), with one row
    per input row; a column of that name is replaced. A null or empty text has an
    empty array. The model must be a BPE model with byte pieces that leaves texts
    unchanged before encoding.
    """
    with open(model_path, "rb") as file:
        content = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, memories = _model(content)
        memory = memories.setdefault((dropout, seed), RememberedIds())
        for batch in slices(batches, text_col, _SLICE):
            data, offsets = text_buffers(batch.column(text_col))
            units = find_units(data, offsets, joined=model.joined)
            n = len(units.hashes)
            raw = data.tobytes()
            doc_key = batch.column("_key").to_numpy(zero_copy_only=False).astype(np.uint64)
            count = np.diff(units.first)
            index = np.arange(n) - np.repeat(units.first[:-1], count)
            keys = mix(mix(np.repeat(doc_key, count) + np.uint64(seed * 1_000_003 & _MASK)) + index.astype(np.uint64))
            cuts = units.hashes
            if dropout and n:
                sizes = np.add.reduceat((data & 0xC0) != 0x80, units.starts, dtype=np.int64) + units.opening
                cuts = mix(cuts + skip_patterns(keys, sizes, dropout))

            def cut(at: np.ndarray) -> list[bytes]:
                texts = []
                for a, b, opening in zip(units.starts[at].tolist(), units.ends[at].tolist(),
                                         units.opening[at].tolist(), strict=True):
                    text = raw[a:b].decode()
                    if _BLANK in text:
                        text = text.replace(_BLANK, _LITERAL)
                    texts.append((" " * opening + text).replace(" ", _BLANK))
                return model.encode_all(texts, keys[at], dropout)

            ids, ends = memory.look_up(cuts, cut)
            bounds = np.append(0, ends)[units.first].astype(np.int32)
            columns = {name: batch.column(name) for name in batch.schema.names if name != "_key"}
            columns["piece_ids"] = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kept = docs.drop("piece_ids", "_key")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    keyed = kept.withColumn("_key", F.xxhash64(F.col(id_col)).bitwiseAND(F.lit((1 << 62) - 1)))
    return keyed.mapInArrow(encode, f"{schema}, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str, output_col: str = "decoded") -> DataFrame:
    """Turn ``piece_ids`` back into text, as column ``output_col``.

    Returns the columns of ``encoded`` and the text; null ids give an empty text.
    Ids that do not form valid UTF-8, which no encoding gives, raise an error.
    """
    with open(model_path, "rb") as file:
        content = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = _model(content)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                column = part.column("piece_ids")
                sizes = np.array([len(x) if x.is_valid else 0 for x in column], np.int64)
                ids = column.flatten().to_numpy(zero_copy_only=False)
                data, offsets = model.decode(ids, np.append(0, np.cumsum(sizes)))
                text = pa.StringArray.from_buffers(
                    len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.tobytes()))
                text.validate(full=True)
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, output_col])

    kept = encoded.drop(output_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(decode, f"{schema}, `{output_col}` string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents with merge dropout and decode them again.

    Returns ``doc_id, n_pieces, piece_ids, lossless``; the last says whether the
    ids decode to the very text.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, path), path)
    return decoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("lossless"))
