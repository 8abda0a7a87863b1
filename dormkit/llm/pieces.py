"""SentencePiece encoding with sampled segmentations, and decoding without loss.

The pieces that fit a text form a lattice from its start to its end. Forward filtering sums, for every
place, the weight of all segmentations that reach it; backward sampling then walks from the end to
the start and picks each piece by its share of that weight. This draws a segmentation with exactly its
probability. The draws are seeded by the row's key and the place in the text, so a row is segmented
alike on every run and in any partition, while equal words in one text can differ.

Between two bytes that never stand together inside a piece, every segmentation has a cut. A text's
lattice is therefore a chain of small ones, here called words. Each distinct word of a batch is filtered
once, and the walks through all its words are made together in numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.llm.common import table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
# Exponent on the weights: 0 makes all segmentations equally likely, large values only the best.
SHARPNESS = 1.0
SEED = 31_337
# Text handled at once.
BATCH_BYTES = 2 << 20


@lru_cache(maxsize=4)
def read_pieces(model_path: str) -> tuple[tuple[bytes, ...], tuple[float, ...]]:
    """``(texts, weights)`` of a model's pieces by id; weight 0 marks pieces never put into a text.

    The scores of a BPE model are merge ranks, not probabilities, so a piece of rank r weighs
    1 / (r + 1), as word frequencies fall. Byte pieces stand for characters without a piece.
    """
    with open(model_path, "rb") as file:
        model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    texts, weights = [], []
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            texts.append(bytes([int(model.id_to_piece(i)[3:-1], 16)]))
            weights.append(0.0)
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
            weights.append(0.0)
        else:
            texts.append(model.id_to_piece(i).replace(SPACE, " ").encode())
            weights.append(1 / (1 + min(-model.get_score(i), model.get_piece_size())))
    return tuple(texts), tuple(weights)


class Lattices:
    """Finds the pieces in words and filters their lattices, all words of a batch together."""

    def __init__(self, texts, weights, sharpness: float = SHARPNESS):
        # Pieces as a tree of bytes: row = node, column = next byte; 0 is the root and means no child.
        children: list[dict[int, int]] = [{}]
        node_of = {}
        self.inside = np.zeros((256, 256), bool)  # byte pairs that occur within a piece
        for i, text in enumerate(texts):
            if weights[i]:
                node = 0
                for byte in text:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                node_of[node] = i
                self.inside[list(text[:-1]), list(text[1:])] = True
        self.next = np.zeros((len(children), 256), np.min_scalar_type(len(children)))
        for node, following in enumerate(children):
            self.next[node, list(following)] = list(following.values())
        self.piece_at = np.full(len(children), -1, np.int32)
        self.piece_at[list(node_of)] = list(node_of.values())
        self.longest = max(len(t) for t, w in zip(texts, weights) if w)
        self.byte_piece = np.zeros(256, np.int32)
        for i, text in enumerate(texts):
            if not weights[i] and len(text) == 1:
                self.byte_piece[text[0]] = i
        # A factor for each byte of a piece changes no segmentation's share, since all have equally many
        # bytes, and keeps the products of weights near one.
        sizes = np.array([len(t) for t in texts])
        weight = np.where(np.array(weights) > 0, np.array(weights), 1 / len(texts)) ** sharpness
        self.weight = weight * 16.0 ** (sizes * sharpness)

    def find(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(start, end, piece)`` of every piece found in the words, and of bytes that need their own.

        Several pieces start at each byte, so places are kept in 32 bits.
        """
        word_end = np.repeat(bounds[1:].astype(np.int32), np.diff(bounds))
        lead = data & 0xC0 != 0x80
        width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
        has_piece = np.zeros(len(data), bool)  # by first byte: the whole character is a piece
        start = np.arange(len(data), dtype=np.int32)
        end, node, found = start + 1, self.next[0, data], []
        while len(start):
            piece = self.piece_at[node]
            hit = piece >= 0
            found.append((start[hit], end[hit], piece[hit]))
            whole = hit & (end - start == width[start]) & lead[start]
            has_piece[start[whole]] = True
            on = np.flatnonzero((node > 0) & (end < word_end[start]))
            start, end, node = start[on], end[on], node[on]
            node = self.next[node, data[end]]
            on = np.flatnonzero(node)
            start, end, node = start[on], end[on] + 1, node[on]
        first = np.maximum.accumulate(np.where(lead, np.arange(len(data)), -1))
        word_start = np.repeat(bounds[:-1], np.diff(bounds))
        alone = np.flatnonzero(~(has_piece[first] & (first >= word_start))).astype(np.int32)
        found.append((alone, alone + 1, self.byte_piece[data[alone]]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def filter(self, data: np.ndarray, bounds: np.ndarray) -> None:
        """Forward filtering of each word: the weight of all ways to each place, and the last pieces' shares.

        Word k has the places ``bounds[k] + k`` to ``bounds[k + 1] + k``. ``first`` gives the first piece
        that ends at a place; ``upto`` holds running shares among the pieces that end together.
        """
        words = np.arange(len(bounds) - 1, dtype=np.int32)
        word = np.repeat(words, np.diff(bounds))
        start, end, piece = self.find(data, bounds)
        order = np.argsort(end, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        del order
        k = word[start]
        goal = end + k
        self.first = np.searchsorted(goal, np.arange(len(data) + len(words) + 1))
        weight, reached = self.weight[piece], np.zeros(len(piece))
        total = np.zeros(len(data) + len(words))
        total[bounds[:-1] + words] = 1.0
        depth = end - bounds[:-1].astype(np.int32)[k]
        by_depth = np.argsort(depth, kind="stable")
        cuts = np.searchsorted(depth[by_depth], np.arange(1, (depth.max() if len(depth) else 0) + 2))
        lengths = np.diff(bounds)
        for d, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]), 1):
            at = by_depth[a:b]
            if not len(at):
                continue
            reached[at] = total[start[at] + k[at]] * weight[at]
            groups = np.flatnonzero(np.diff(goal[at], prepend=-1))
            total[goal[at[groups]]] = np.add.reduceat(reached[at], groups)
            if d % 32 == 0:  # only ratios matter: keep the weights of long words in range
                long = np.flatnonzero(lengths > d)
                recent = (bounds[long] + long + d)[:, None] - np.arange(min(self.longest + 1, d))
                total[recent] /= total[recent].max(axis=1, keepdims=True)
        self.piece, self.size = piece, end - start
        del weight, depth, by_depth, k, start, end
        if len(goal):
            ends = np.flatnonzero(np.diff(goal, prepend=-1))
            before = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, append=len(goal)))
            reached /= np.add.reduceat(reached, ends)[before]
            np.cumsum(reached, out=reached)
            reached -= before  # earlier groups sum to one each
            reached[np.append(ends[1:], len(goal)) - 1] = 2.0  # the last one always ends the search
        self.upto = reached.astype(np.float32)


def _draws(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend on key and place alone (a 64-bit mix of both)."""
    x = keys + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)


def sample(lattices: Lattices, texts: pa.Array, keys: np.ndarray) -> pa.ListArray:
    """Piece ids of each text; nulls stay null and empty texts have none.

    As the model's own encoder does, a text is given a leading space, which decoding takes off.
    """
    texts = texts.cast(pa.binary())
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(b" ", texts, b""))
    spaced = pc.fill_null(spaced, b"")
    offsets = np.frombuffer(spaced.buffers()[1], np.int32)[spaced.offset:spaced.offset + len(spaced) + 1].astype(np.int64)
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    at_end = np.zeros(len(data), np.int32)  # a piece's id + 1 at its last byte
    if len(data):
        begins = np.ones(len(data), bool)
        begins[1:] = ~lattices.inside[data[:-1], data[1:]]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        begin = np.flatnonzero(begins)
        bounds = np.append(begin, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        known = np.frombuffer(words.dictionary.buffers()[1], np.int32)[:len(words.dictionary) + 1].astype(np.int64)
        lattices.filter(np.frombuffer(words.dictionary.buffers()[2], np.uint8)[:known[-1]], known)
        base = (known[:-1] + np.arange(len(known) - 1))[words.indices.to_numpy()]
        row = np.repeat(np.arange(len(texts)), np.diff(offsets))[begin]
        left, key, shift = np.diff(bounds).astype(np.int64), keys[row], begin - offsets[row]
        while len(begin):  # every pass takes the last piece off each word that is left
            edge = lattices.first[base + left]
            draw = _draws(key, shift + left)
            later = np.flatnonzero(lattices.upto[edge] <= draw)
            while len(later):
                edge[later] += 1
                later = later[lattices.upto[edge[later]] <= draw[later]]
            at_end[begin + left - 1] = lattices.piece[edge] + 1
            left = left - lattices.size[edge]
            on = left > 0
            base, left, key, shift, begin = base[on], left[on], key[on], shift[on], begin[on]
    taken = at_end > 0
    counts = np.zeros(len(data) + 1, np.int32)
    np.cumsum(taken, out=counts[1:])
    counts = counts[offsets]
    return pa.ListArray.from_arrays(pa.array(counts), pa.array(at_end[taken] - 1), mask=texts.is_null())


def join_pieces(texts: tuple[bytes, ...], ids: pa.ListArray) -> pa.Array:
    """The text of each list of piece ids; nulls stay null."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes[flat])
    source = np.repeat((starts[flat] - ends + sizes[flat]).astype(np.int32), sizes[flat])
    source += np.arange(len(source), dtype=np.int32)
    data = np.frombuffer(b"".join(texts), np.uint8)[source]
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(lengths)])]
    filled = np.diff(bounds) > 0
    data = np.delete(data, bounds[:-1][filled])  # the leading spaces
    bounds = (bounds - np.concatenate([[0], np.cumsum(filled)])).astype(np.int32)
    whole = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.string())
    return pc.if_else(ids.is_valid(), whole, pa.scalar(None, pa.string()))


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch cut so that each part holds about ``BATCH_BYTES`` of text, or one long text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def encode(docs: DataFrame, model_path: str, sharpness: float = SHARPNESS) -> DataFrame:
    """``(doc_id, ids, lossless)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` are the sampled pieces of the whole text, and ``lossless`` tells whether they decode to exactly
    that text. A null text has null ids and an empty one none; rows that repeat a ``doc_id`` and
    text are segmented alike. Other columns are ignored.
    """
    texts, weights = read_pieces(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(texts, weights, sharpness)
        for batch in batches:
            for part in _slices(batch, 2):
                ids = sample(lattices, part.column(2), part.column(1).to_numpy().view(np.uint64))
                same = pc.fill_null(pc.equal(join_pieces(texts, ids), part.column(2)), True)
                yield pa.RecordBatch.from_arrays([part.column(0), ids, same], ["doc_id", "ids", "lossless"])

    return docs.select("doc_id", F.xxhash64(F.lit(SEED), "doc_id").alias("key"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, lossless boolean")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, ids)``; null ids give a null text."""
    texts, _ = read_pieces(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), join_pieces(texts, batch.column(1))], ["doc_id", "text"])

    return encoded.select("doc_id", F.col("ids").cast("array<int>")).mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pieces of every document."""
    return encode(table(spark, data_dir, "documents"), default_model())
