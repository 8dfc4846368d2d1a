"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer reads characters and writes piece ids: a normaliser marks each space and
the start of the text, one path per piece spells its characters, and any character also
has a path of single bytes, so every text can be encoded. The encoding of a text is the
path with the least sum of weights. Piece weights follow the frequency rank that the
vocabulary stores: the logarithm of the rank, as in a Zipf distribution.

No piece continues past the start of a marked word or over a character that no piece
contains. The shortest path of a text is therefore the shortest paths of the stretches
between such places, one after the other, and frequent stretches are looked up instead
of searched again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from math import inf, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.llm.texts import read_corpus

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"


class PieceTransducer:
    """Compiled vocabulary. ``pieces`` lists text pieces as (id, piece, rank); ``byte_ids`` the 256 byte pieces.

    States are numbers: the arc of letter class c from state s leads to ``base[s] + c``,
    if ``owner`` of that state is s. ``number`` and ``weight`` hold the piece ending there.
    """

    def __init__(self, pieces: list[tuple[int, str, float]], byte_ids: list[int]):
        inner = {c for _, piece, _ in pieces for c in piece.lstrip(MARK)}
        if MARK in inner:
            raise ValueError("a piece holds a word mark after its first letter")
        self.byte_ids = np.array(byte_ids)
        self.byte_weight = 2 * log(max((rank for _, _, rank in pieces), default=0) + 2)
        spelled = {number: piece.replace(MARK, " ").encode() for number, piece, _ in pieces}
        spelled |= {number: bytes([b]) for b, number in enumerate(byte_ids)}
        by_id = [spelled.get(k, b"") for k in range(max(spelled) + 1)]
        self.spelling = np.frombuffer(b"".join(by_id), np.uint8)
        self.spelling_size = np.array([len(x) for x in by_id])
        self.spelling_start = np.cumsum(self.spelling_size) - self.spelling_size
        # Spaces with the letters after them, or a white-space character that no piece holds.
        alone = "".join(c for c in "\n\r\t" if c not in inner)
        self.stretch = re.compile(f"[{alone}]| *[^ {alone}]+| +" if alone else " *[^ ]+| +")

        # The normaliser: a space reads as the mark, and a mark in the text as a letter that no piece holds.
        self.letter = np.zeros(0x110000, np.int32)
        for k, char in enumerate(sorted(inner)):
            self.letter[ord(char)] = k + 2
        self.letter[ord(" ")] = 1
        tree: dict = {}
        for number, piece, rank in pieces:
            node = tree
            for char in piece:
                node = node.setdefault(1 if char == MARK else int(self.letter[ord(char)]), {})
            node[0] = (number, log(rank + 2))
        self._pack(tree, len(inner) + 2)

    def _pack(self, tree: dict, letters: int) -> None:
        nodes, order = [tree], []
        while nodes:
            node = nodes.pop()
            order.append(node)
            nodes.extend(child for c, child in node.items() if c)
        size = 4 * len(order) + 2 * letters
        self.base, self.owner = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.number, self.weight = np.full(size, -1, np.int32), np.zeros(size, np.float64)
        free, place = bytearray(b"\1") * size, {id(tree): 0}
        free[0] = 0
        bases, at = {}, 1
        for node in sorted(order, key=len, reverse=True):
            arcs = sorted(c for c in node if c)
            if arcs:
                slot, tries = free.index(1, max(at, arcs[0])), 0
                while not all(free[slot - arcs[0] + c] for c in arcs):
                    slot, tries = free.index(1, slot + 1), tries + 1
                if tries > 20:  # this far the table is too full for nodes of this size
                    at = (at + slot) // 2
                bases[id(node)] = base = slot - arcs[0]
                for c in arcs:
                    free[base + c] = 0
                    place[id(node[c])] = base + c
        for node in order:
            state = place[id(node)]
            self.base[state] = bases.get(id(node), 0)
            for c in node:
                if c:
                    self.owner[place[id(node[c])]] = state
            if 0 in node:
                self.number[state], self.weight[state] = node[0]

    def shortest_paths(self, stretches: list[str]) -> list[bytes]:
        """Piece ids, as 32-bit integers, of the path with the least weight through each stretch.

        Composition walks the transducer from every character of every stretch at once;
        the paths are then relaxed from left to right, one offset of all stretches at a time.
        """
        sizes = np.array([len(x) for x in stretches], np.int64)
        codes = np.frombuffer("".join(stretches).encode("utf-32-le", "surrogatepass"), np.uint32)
        firsts = np.cumsum(sizes) - sizes
        offset = np.arange(len(codes)) - np.repeat(firsts, sizes)
        room = np.repeat(sizes, sizes) - offset
        classes = self.letter[codes]
        # One arc per character for its bytes, then one per piece found.
        n_bytes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        at, state = np.arange(len(codes)), np.zeros(len(codes), np.int32)
        arcs = [(at, at + 1, np.full(len(codes), -1, np.int32), self.byte_weight * n_bytes)]
        length = 0
        while len(at):
            onward = self.base[state] + classes[at + length]
            lives = (self.owner[onward] == state) & (classes[at + length] > 0)
            at, state = at[lives], onward[lives]
            length += 1
            ends = self.number[state] >= 0
            arcs.append((at[ends], at[ends] + length, self.number[state[ends]], self.weight[state[ends]]))
            more = room[at] > length
            at, state = at[more], state[more]
        start, end, number, weight = (np.concatenate(column) for column in zip(*arcs))
        order = np.argsort(offset[start], kind="stable")
        start, end, number, weight = start[order], end[order], number[order], weight[order]
        limits = np.searchsorted(offset[start], np.arange(sizes.max(initial=0) + 1))
        # Ends count within a stretch, so position p + k of the k-th stretch is never shared.
        shift = np.repeat(np.arange(len(sizes)), sizes)[start]
        source, target = start + shift, end + shift
        best = np.full(len(codes) + len(sizes), inf)
        best[firsts + np.arange(len(sizes))] = 0
        via = np.zeros(len(best), np.int64)
        for low, high in zip(limits[:-1], limits[1:]):
            total, to = best[source[low:high]] + weight[low:high], target[low:high]
            # Arcs from one place end in different places, but a piece may tie with a byte arc.
            for part in (number[low:high] < 0, number[low:high] >= 0):
                better = part & (total < best[to])
                best[to[better]], via[to[better]] = total[better], low + np.flatnonzero(better)
        owner, place = np.arange(len(sizes)), firsts + sizes + np.arange(len(sizes))
        steps = [(np.zeros(0, np.int64),) * 2]
        while len(owner):
            arc = via[place]
            steps.append((start[arc], number[arc]))
            place = source[arc]
            onward = place > (firsts + np.arange(len(sizes)))[owner]
            owner, place = owner[onward], place[onward]
        start, number = (np.concatenate(column) for column in zip(*steps))
        order = np.argsort(start)
        start, number = start[order], number[order]
        ids_each = np.where(number < 0, n_bytes[start], 1)
        firsts_out = np.cumsum(ids_each) - ids_each
        ids = np.repeat(number, ids_each).astype(np.int32)
        raw = np.frombuffer("".join(stretches).encode("utf-8", "surrogatepass"), np.uint8)
        in_bytes = np.flatnonzero(ids < 0)
        char = np.repeat(np.arange(len(start)), ids_each)[in_bytes]
        ids[in_bytes] = self.byte_ids[raw[(np.cumsum(n_bytes) - n_bytes)[start[char]] + in_bytes - firsts_out[char]]]
        bounds = 4 * np.append(firsts_out, len(ids))[np.searchsorted(start, np.append(firsts, len(codes)))]
        flat, limits = ids.tobytes(), bounds.tolist()
        return [flat[low:high] for low, high in zip(limits[:-1], limits[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell, without the space that encoding puts first."""
        size = self.spelling_size[ids]
        shift = self.spelling_start[ids] - (np.cumsum(size) - size)
        raw = self.spelling[np.arange(size.sum()) + np.repeat(shift, size)].tobytes()
        return raw.decode("utf-8", "surrogatepass")[1:]


class PieceEncoder:
    """Encodes texts in one process; forgets known stretches beyond ``most_bytes``, which changes no result."""

    def __init__(self, transducer: PieceTransducer, most_bytes: int = 32 << 20):
        self.transducer, self.most_bytes = transducer, most_bytes
        self.paths: dict[str, bytes] = {}
        self.held_bytes = 0

    def encode(self, texts: list[str | None], together: int = 250_000) -> Iterator[np.ndarray | None]:
        """Piece ids of each text, None for None; about ``together`` characters run at once."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size >= together:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str | None]) -> Iterator[np.ndarray | None]:
        if self.held_bytes > self.most_bytes:
            self.paths, self.held_bytes = {}, 0
        cut = [None if t is None else self.transducer.stretch.findall(" " + t) for t in texts]
        for new in self._portions({x for stretches in cut if stretches for x in stretches} - self.paths.keys()):
            paths = self.transducer.shortest_paths(new)
            self.paths.update(zip(new, paths))
            # A text and a bytes object and their entry take about 150 bytes beside their content.
            self.held_bytes += sum(len(x) + len(path) + 150 for x, path in zip(new, paths))
        for stretches in cut:
            yield None if stretches is None else np.frombuffer(b"".join(map(self.paths.__getitem__, stretches)), np.int32)

    def _portions(self, stretches: Iterable[str], together: int = 150_000) -> Iterator[list[str]]:
        """The stretches in lists of about ``together`` characters; the arcs of one list are held at a time."""
        held, size = [], 0
        for stretch in stretches:
            held.append(stretch)
            size += len(stretch)
            if size >= together:
                yield held
                held, size = [], 0
        if held:
            yield held


def load_transducer(model_file: str | None = None) -> PieceTransducer:
    """Compile the vocabulary of a SentencePiece model file, by default the one in ``TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return PieceTransducer([(i, model.id_to_piece(i), -model.get_score(i)) for i in plain], byte_ids)


def encode_pieces(transducer: PieceTransducer, text: Column) -> Column:
    """Struct of ``ids`` and ``restored``: whether decoding the ids gives the text again.

    A null text gives null ids; an empty one encodes as the mark of its start.
    """

    @F.pandas_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(transducer)
        frame = lambda rows: pd.DataFrame(rows, columns=["ids", "restored"], dtype=object)
        for texts in batches:
            # Rows are handed on every 250,000 pieces, however many texts a batch holds.
            rows, size = [], 0
            for text, ids in zip(texts, encoder.encode(texts)):
                rows.append((ids, None if text is None else transducer.decode(ids) == text))
                size += 0 if ids is None else len(ids)
                if size >= 250_000:
                    yield frame(rows)
                    rows, size = [], 0
            if rows:
                yield frame(rows)

    return encode(text)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, their number, and whether they decode to the same text."""
    return encode_documents(read_corpus(spark, data_dir, "documents"), load_transducer())


def encode_documents(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """``doc_id``, ``ids``, ``n_pieces`` and ``restored`` of each row of ``docs``."""
    encoded = docs.select("doc_id", encode_pieces(transducer, F.col("text")).alias("encoded"))
    return encoded.select("doc_id", "encoded.ids", F.when(F.col("encoded.ids").isNotNull(), F.size("encoded.ids")).alias("n_pieces"), "encoded.restored")
