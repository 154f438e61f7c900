"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end, the
text falls into groups that correspond to each other.  They are found by
pointer jumping: every token points to the overlapping token that reaches
farthest right, and following two pointers at once, again and again, takes all
tokens to the last one of their group.

Neither tokenizer joins tokens across a space after something solid, so texts
are cut into words there, and each distinct word of a chunk of documents is
aligned once.  How many documents link a pair of ids is counted over all chunks,
and looked up again for the pairs that each chunk holds.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import cut_lineage
from dugout.llm.tokens import WHITE, byte_level_tokens

#: Words, repeats included, after which a chunk of documents is complete.
WORDS_PER_CHUNK = 500_000
#: Distinct words encoded in one call, whose results take far more memory than their ids.
WORDS_PER_CALL = 2000
#: How B writes a space in its pieces.
SPACE = "\u2581"
WORD_START = re.compile(f"(?<=[^{WHITE}])(?= )")
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
CHUNK = (
    "chunk string, doc_ids array<bigint>, figures array<bigint>, digests array<string>, "
    "pairs array<bigint>, holders array<bigint>, links binary"
)


class Tokenizers:
    """A byte-level tokenizer (A), a sentencepiece model (B), and the bytes of their ids."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_path)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_path)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.a_bytes = byte_level_tokens(self._a)
        self.b_bytes = [
            bytes([int(p[1:-1], 16)]) if self._b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, side))) for side in (self.a_bytes, self.b_bytes))
        #: Each id as text before a comma, a bar and a semicolon.
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(pieces))) for mark in ",|;"]
        self._space = self._b.piece_to_id(SPACE)
        #: Whether no piece of B goes on with a space after anything else.
        self.cuts = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)

    def words(self, text: str) -> list[str]:
        """The text with a space before it, in pieces that both tokenizers encode separately."""
        return WORD_START.split(f" {text}") if self.cuts else [f" {text}"]

    def encode(self, words: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """The ids of all words in a row, and how many each word has, for A and for B."""
        a, b = [], []
        for at in range(0, len(words), WORDS_PER_CALL):
            part = words[at : at + WORDS_PER_CALL]
            a.append(_flat([e.ids for e in self._a.encode_batch_fast(part, add_special_tokens=False)]))
            # B puts a space before each text itself, but leaves an empty one empty.
            b.append(_flat([ids or [self._space] for ids in self._b.encode([w[1:] for w in part], num_threads=1)]))
        return tuple(tuple(map(np.concatenate, zip(*side))) for side in (a, b))


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.int64, counts.sum()), counts


@lru_cache(maxsize=1)
def _tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    return Tokenizers(byte_path, piece_path)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B the last A token of its group, given where the tokens end.

    Of the tokens that overlap one, that over its last byte reaches farthest right.
    """
    ends, n = np.concatenate([a_ends, b_ends]), len(a_ends)
    over_last = np.concatenate([n + np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)])
    towards = np.where((ends[over_last] > ends) | (np.arange(len(ends)) >= n), over_last, np.arange(len(ends)))
    while True:
        farther = towards[towards]
        if np.array_equal(farther, towards):
            return towards[:n], towards[n:]
        towards = farther


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; runs may be empty."""
    return np.diff(_starts(values)[starts])


def _spread(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of the given ``rows``, and which of ``rows`` each belongs to."""
    counts = np.diff(starts)[rows]
    owner = np.repeat(np.arange(len(rows)), counts)
    return np.arange(len(owner)) - np.repeat(_starts(counts)[:-1], counts) + starts[rows][owner], owner


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct numbers in ascending order; quick where runs are sorted already."""
    values = np.sort(values, kind="stable")
    return values[np.diff(values, prepend=-1) != 0]


class AlignedWords:
    """Figures, written groups and linked id pairs of each of some distinct words."""

    def __init__(self, words: list[str], tokenizers: Tokenizers):
        (a_ids, a_counts), (b_ids, b_counts) = tokenizers.encode(words)
        #: Whether the tokens of both tokenizers give the word back.
        self.sound = _give_back(words, a_ids, a_counts, tokenizers.a_bytes, tokenizers.a_sizes)
        self.sound &= _give_back(words, b_ids, b_counts, tokenizers.b_bytes, tokenizers.b_sizes)
        a_ids, b_ids = a_ids[np.repeat(self.sound, a_counts)], b_ids[np.repeat(self.sound, b_counts)]
        a_counts, b_counts = a_counts * self.sound, b_counts * self.sound
        a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a_ids]), np.cumsum(tokenizers.b_sizes[b_ids])
        a_last, b_last = last_of_group(a_ends, b_ends)
        word_of_a = np.repeat(np.arange(len(words)), a_counts)

        # Each stretch between two ends lies in one token of A and one of B, which overlap there alone.
        stretches = _distinct(np.concatenate([a_ends, b_ends]))
        over_a = np.searchsorted(a_ends, stretches)
        n_links = np.bincount(word_of_a[over_a], minlength=len(words))
        n_groups = np.bincount(word_of_a[_distinct(a_last)], minlength=len(words))
        self.figures = np.stack([a_counts, b_counts, n_groups, n_links])
        linked = a_ids[over_a] << 32 | b_ids[np.searchsorted(b_ends, stretches)]
        #: Distinct id pairs, A's in the upper 32 bits, and the place there of each word's links.
        self.pairs = _distinct(linked)
        self.links = np.searchsorted(self.pairs, linked)
        self.link_starts = _starts(n_links)

        # Each word's groups as "a1,a2|b1;", closed by a semicolon.
        side, group = np.repeat([0, 1], [len(a_ids), len(b_ids)]), np.concatenate([a_last, b_last])
        order = np.argsort(2 * group + side, kind="stable")
        ids, side, group = np.concatenate([a_ids, b_ids])[order], side[order], group[order]
        mark = np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=-1) != 0)
        parts = list(map(tokenizers.written.__getitem__, (3 * ids + mark).tolist()))
        starts = _starts(a_counts + b_counts).tolist()
        self.written = ["".join(parts[x:y]) for x, y in zip(starts, starts[1:])]


def _give_back(words: list[str], ids: np.ndarray, counts: np.ndarray, tokens: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Whether the bytes of each word's tokens are those of the word."""
    raw = [w.encode() for w in words]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    fits = _sums(sizes[ids], _starts(counts)) == lengths
    told = np.frombuffer(b"".join(map(tokens.__getitem__, ids[np.repeat(fits, counts)].tolist())), np.uint8)
    real = np.frombuffer(b"".join(w for w, same in zip(raw, fits) if same), np.uint8)
    fits[fits] = _sums(told != real, _starts(lengths[fits])) == 0
    return fits


def align_chunk(doc_ids: list, texts: list[np.ndarray], words: list[str], tokenizers: Tokenizers) -> dict:
    """One row of ``CHUNK``, given which ``words`` each text is made of."""
    aligned = AlignedWords(words, tokenizers)
    texts = [t if aligned.sound[t].all() else t[:0] for t in texts]
    starts, used = _starts([len(t) for t in texts]), np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64)
    written = aligned.written.__getitem__
    digests = [sha256("".join(map(written, t.tolist())).encode()[:-1]).hexdigest() if len(t) else "" for t in texts]
    # Each word once for every document, then each of their pairs once.
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    once = _distinct(owner * len(words) + used)
    places, entry = _spread(once % max(1, len(words)), aligned.link_starts)
    held = _distinct(once[entry] // max(1, len(words)) * len(aligned.pairs) + aligned.links[places])
    holders = np.bincount(held % max(1, len(aligned.pairs)), minlength=len(aligned.pairs))
    kept = [starts, used, aligned.link_starts, aligned.links]
    return {
        "chunk": uuid.uuid4().hex,
        "doc_ids": doc_ids,
        "figures": np.concatenate([_sums(f[used], starts) for f in aligned.figures]),
        "digests": digests,
        "pairs": aligned.pairs,
        "holders": holders,
        "links": _compress(kept),
    }


def _compress(arrays: list[np.ndarray]) -> bytes:
    """Arrays of numbers below 2^31 as compressed bytes."""
    sizes = np.array([len(arrays), *map(len, arrays)], "<i4")
    raw = b"".join(a.astype("<i4").tobytes() for a in [sizes, *arrays])
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _expand(packed: bytes) -> list[np.ndarray]:
    raw = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), "<i4")
    sizes = raw[1 : 1 + raw[0]]
    return np.split(raw[1 + raw[0] :].astype(np.int64), np.cumsum(sizes)[:-1])


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Rows of ``CHUNK``: documents in chunks, each with its distinct id pairs and how many documents hold them."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(byte_path, piece_path)
        schema = pa.schema(
            [("chunk", pa.string()), *((n, pa.list_(pa.int64())) for n in ("doc_ids", "figures")), ("digests", pa.list_(pa.string())),
             *((n, pa.list_(pa.int64())) for n in ("pairs", "holders")), ("links", pa.binary())]
        )

        def finished() -> pa.RecordBatch:
            row = align_chunk(doc_ids, texts, list(places), tokenizers)
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

        doc_ids, texts, size, places = [], [], 0, defaultdict()
        places.default_factory = places.__len__
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                words = tokenizers.words(text) if text else []
                doc_ids.append(doc_id)
                texts.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= WORDS_PER_CHUNK:
                    yield finished()
                    doc_ids, texts, size = [], [], 0
                    places.clear()
        if doc_ids:
            yield finished()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, CHUNK)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each chunk, with the sums over their links."""
    for batch in batches:
        for row in batch.to_pylist():
            starts, used, link_starts, links = _expand(row["links"])
            # Pairs come back in no certain order.
            found = np.zeros((2, 1 + max((p["at"] for p in row["counts"] or ()), default=0)), np.int64)
            for pair in row["counts"] or ():
                found[:, pair["at"]] = pair["n"], pair["best"]
            n_best, count_sum = (_sums(_sums(values[links], link_starts)[used], starts) for values in found[::-1])
            figures = np.array(row["figures"], np.int64).reshape(len(FIGURES), -1)
            columns = [row["doc_ids"], *figures, n_best, count_sum]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(row["digests"], pa.string())],
                names=["doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256"],
            )


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document and over all of them.

    ``byte_path`` is a byte-level tokenizer's file (A), ``piece_path`` a sentencepiece
    model with byte fallback (B).  A encodes each text with a space before it, as B
    adds one.  Special tokens are ordinary text.  Groups lie between the places where tokens of
    both end; tokens are linked if they overlap; a pair of ids counts as many
    documents as hold it linked.

    Returns one row per row of ``docs``: ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b``, ``n_groups`` and ``n_links``, ``n_best`` (links whose count no other pair of
    their A id exceeds), ``count_sum`` (over all links) and ``groups_sha256``, a digest of
    the groups written as ``a1,a2|b1;a3|b2,b3``.  Texts that are null or empty, or that
    the tokens of A or B don't give back byte by byte, have no tokens: zeros and
    an empty digest.  Repeated rows count as documents of their own.
    """
    chunks = cut_lineage(align_documents(docs, byte_path, piece_path))
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("at", "held")).select(
        "chunk", "at", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("holders")
    )
    counts = held.groupBy("pair").agg(F.sum("holders").alias("n")).withColumn("a", F.shiftright("pair", 32))
    # One row for each id of A at most.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("highest")))
    rated = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    looked_up = held.join(rated, "pair").groupBy("chunk").agg(F.collect_list(F.struct("at", "n", "best")).alias("counts"))
    figures = ", ".join(f"{name} bigint" for name in ["doc_id", *FIGURES, "n_best", "count_sum"])
    return (
        chunks.select("chunk", "doc_ids", "figures", "digests", "links")
        .join(looked_up, "chunk", "left")
        .mapInArrow(_add_counts, f"{figures}, groups_sha256 string")
    )
