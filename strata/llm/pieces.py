"""SentencePiece BPE ids of whole texts and back, by a table of last tokens.

A sequence of pieces is what byte-pair merging gives exactly if every two
neighbours in it are: merging their characters alone must leave that pair. So
each prefix of a text has one last piece, which an automaton's matches and the
pair test find from the left; the ids are read backwards from the end.

Between two characters that follow each other in no piece, a text falls into
parts that merge by themselves. The table is made once for each distinct part.
"""

from __future__ import annotations

import codecs
import functools
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from strata.llm.text_hashes import text_chunks

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Parts remembered by a worker: twice so many at most, of at most so many bytes each.
MOST_PARTS, LONGEST_PART = 1 << 17, 64
#: Answers to the pair test remembered by a worker.
MOST_PAIRS = 1 << 19


def model_file(path: str | None = None) -> bytes:
    """The model's content, to be shipped to tasks (under 1 MB).

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _single_bytes(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("strata-single-bytes", _single_bytes)


class Pieces:
    """A BPE model with byte fallback and no text normalisation but the marked spaces."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, trained = proto.normalizer_spec, proto.trainer_spec
        kinds = {p.type for p in proto.pieces}
        if (
            trained.model_type != trained.BPE
            or not trained.byte_fallback
            or trained.treat_whitespace_as_suffix
            or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not (rules.add_dummy_prefix and rules.escape_whitespaces)
        ):
            raise ValueError("only BPE models with byte fallback and identity normalisation are supported")
        self.end = trained.eos_id
        self.text = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.score = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        #: Pairs of bytes that no piece holds; a character's later bytes never begin a part.
        self.apart = np.ones((256, 256), bool)
        self.apart[:, 0x80:0xC0] = False
        for piece in self.ids:
            written = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            self.apart[written[:-1], written[1:]] = False
        shown = {NORMAL: lambda p: p.piece.replace(SPACE, " ").encode(), BYTE: lambda p: bytes([int(p.piece[3:5], 16)])}
        shown |= {CONTROL: lambda p: b"", UNKNOWN: lambda p: trained.unk_surface.encode()}
        self.surface = pa.array([shown[p.type](p) for p in proto.pieces], pa.large_binary())
        self.opens = np.array([p.type == NORMAL and p.piece.startswith(SPACE) for p in proto.pieces])
        self.silent = np.array([p.type == CONTROL for p in proto.pieces])
        self.length = [len(p) for p in self.text]
        #: Ids of parts as 32-bit numbers, side by side.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.pairs: dict[int, bool] = {}

    # Only encoding needs these two; a worker that decodes never makes them.
    @functools.cached_property
    def matches(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            found.add_word(piece, i)
        found.make_automaton()
        return found

    @functools.cached_property
    def histories(self) -> list[tuple[list[tuple[str, float]], list[tuple[str, float]]] | None]:
        return [self._history(p) if p in self.ids else None for p in self.text]

    def _history(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """The parts at a piece's left and at its right edge while it is merged.

        Each comes with the score of the merge that takes it up. None if the piece
        never comes about, or by scores that rise, so that other merges could come between.
        """
        parts, left, right, before = list(piece), [], [], np.inf
        while len(parts) > 1:
            joined = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf or best > before:
                return None
            at, before = joined.index(best), best
            if at == 0:
                left.append((parts[0], best))
            if at == len(parts) - 2:
                right.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (piece, -np.inf)], [*right, (piece, -np.inf)]

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces leaves these two; ``left`` -1 is a text's start."""
        if left < 0:
            return self._remain("", self.text[right])
        if self.histories[left] is None or self.histories[right] is None:
            return self._remain(self.text[left], self.text[right])
        ending, beginning = self.histories[left][1], self.histories[right][0]
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = ending[i], beginning[j]
            across = self.score.get(a + b)
            # Of equal scores the leftmost pair goes first.
            if across is not None and across > a_taken and across >= b_taken:
                return False
            if a_taken == b_taken == -np.inf:
                return True
            if a_taken >= b_taken:
                i += 1
            else:
                j += 1

    def _remain(self, before: str, after: str) -> bool:
        parts = list(before + after)
        while True:
            joined = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined, default=-np.inf)
            if best == -np.inf:
                return parts == [p for p in (before, after) if p]
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def merged(self, text: str) -> list[int]:
        """The ids of a text whose spaces are marked."""
        last = [-1] * len(text)  # -1: a character without a piece
        count = len(self.text)
        for end, piece in self.matches.iter(text):
            if last[end] < 0:
                start = end - self.length[piece]
                before = last[start] if start >= 0 else -1
                pair = before * count + piece  # one number takes less memory than two in a tuple
                fits = self.pairs.get(pair)
                if fits is None:
                    if len(self.pairs) >= MOST_PAIRS:
                        self.pairs.clear()
                    fits = self.pairs[pair] = self._neighbours(before, piece)
                if fits:
                    last[end] = piece
        ids, end = [], len(text) - 1
        while end >= 0:
            piece = last[end]
            if piece < 0:
                ids.extend(self.bytes[b] for b in reversed(text[end].encode()))
                end -= 1
            else:
                ids.append(piece)
                end -= self.length[piece]
        return ids[::-1]

    def part(self, part: bytes) -> bytes:
        found = self.known.get(part)
        if found is None:
            found = self.older.get(part) or array("i", self.merged(part.decode().replace(" ", SPACE))).tobytes()
            if len(part) <= LONGEST_PART:
                if len(self.known) >= MOST_PARTS:
                    self.known, self.older = {}, self.known
                self.known[part] = found
        return found

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Lists of ids, each with the end id; together one list for each text."""
        for _, _, data, offsets in text_chunks(pc.replace_substring(texts, SPACE, " ")):
            filled = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][filled], 32)
            offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
            cut = np.ones(len(data) + 1, bool)
            cut[1:-1] = self.apart[data[:-1], data[1:]]
            cut[offsets] = True
            edges = np.flatnonzero(cut)
            parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype("<i8")), pa.py_buffer(data)])
            coded = parts.dictionary_encode()
            lists = [self.part(p) for p in coded.dictionary.to_pylist()] + [array("i", [self.end]).tobytes()]
            # The end id is one more part after those of each text.
            first = np.searchsorted(edges[:-1], offsets)
            order = np.insert(coded.indices.to_numpy(), first[1:], len(lists) - 1)
            sizes = np.array([len(x) for x in lists], np.int64) // array("i").itemsize
            starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
            flat = np.frombuffer(b"".join(lists), np.int32)
            taken = sizes[order]
            ends = np.cumsum(taken)
            ids = flat[np.arange(ends[-1]) + np.repeat(starts[order] - ends + taken, taken)]
            bounds = np.concatenate([[0], ends])[first + np.arange(len(first))]
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null lists give empty texts.

        Byte ids on both sides of a control id are read as neighbours.
        """
        flat, bounds = ids.flatten(), np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        numbers = flat.to_numpy()
        spoken = np.flatnonzero(~self.silent[numbers])  # the first one's mark stands for no space of the text
        at = np.searchsorted(spoken, bounds)
        opener = np.zeros(len(ids), bool)
        has = at[:-1] < at[1:]
        opener[has] = self.opens[numbers[spoken[at[:-1][has]]]]
        pieces = self.surface.take(flat)
        _, places, data = pieces.buffers()
        places = np.frombuffer(places, "<i8")[pieces.offset : pieces.offset + len(pieces) + 1] if len(pieces) else np.zeros(1, np.int64)
        data = memoryview(data) if data else b""
        edges = places[bounds].tolist()
        texts = [bytes(data[a + o : b]).decode("utf-8", "strata-single-bytes") for a, b, o in zip(edges, edges[1:], opener.tolist())]
        return pa.array(texts, pa.string())


@functools.lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encoded(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """``doc_id, ids`` of every document: the ids of its whole text, then the end id.

    A null or empty text has the end id alone. Rows with equal or null ids are
    rows like any other; other columns of ``docs`` are ignored.
    """
    model = model or model_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for ids in pieces(model).encode(b.column(1)):
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(ids)), ids], ["doc_id", "ids"])
                at += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decoded(tokens: DataFrame, model: bytes | None = None) -> DataFrame:
    """``tokens`` with the column ``ids`` replaced by ``text``; a null list gives an empty text."""
    model = model or model_file()
    kept = [c for c in tokens.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pieces(model).decode(b.columns[-1])], [*kept, "text"])

    schema = tokens.select(*kept).schema.add("text", "string")
    return tokens.select(*kept, "ids").mapInArrow(run, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of ids, with digests of its ids and of the text they give back."""
    ids = encoded(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    marked = ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), listed.alias("ids_sha256"), "ids")
    return decoded(marked).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
