"""SentencePiece encoding and decoding by suffix-array matching.

For a byte-pair model with byte fallback, whose pieces never join letters with
anything but blanks before them, so that texts can be encoded word by word.  A batch
of texts is reduced to its distinct words, these are laid end to end and indexed by a suffix array, and every piece of the vocabulary
is looked up in it by binary search.  The occurrences are edges over the
text; they are relaxed from left to right, in all words at once.  An edge
is taken if byte-pair merging would leave its piece and the piece before it as they
are.  Exactly one edge into every position passes, so the path found is the
encoding that merging pair by pair would give.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.tables import read_documents

SPACE = "▁"             # stands for a blank in pieces
SLICE_CHARS = 500_000       # characters of text encoded at once, to bound memory
NEW_CHARS = 100_000         # characters of new words laid end to end at once, likewise
KNOWN_WORDS = 200_000       # encoded words remembered by a Python worker
PAIR_SLOTS = 1 << 20        # places for pairs of pieces already checked for further merging, likewise


def _word_pattern(characters: set[str]) -> re.Pattern:
    """Splits texts into words: letters or other characters, with the blanks before them.

    Numerals such as a superscript two count as other characters.
    """
    numerals = "".join(sorted(c for c in characters if c.isalnum() and not c.isalpha() and not c.isdecimal()))
    letter, other = f"[^\\W\\d_{numerals}]", f"(?:[^\\w{SPACE}\n]|[\\d_{numerals}])"
    return re.compile(f"{SPACE}*(?:{letter}+|{other}+)|{SPACE}+|\n")


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model by id; ``kinds`` has n(ormal), b(yte) or another letter."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str

    @staticmethod
    def read(model_file: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        return Vocabulary(
            tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)),
            "".join("b" if model.is_byte(i) else "x" if model.is_control(i) or model.is_unknown(i)
                    or model.is_unused(i) else "n" for i in ids))

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces) if self.kinds[i] == "n"}

    @cached_property
    def byte_ids(self) -> dict[int, int]:
        return {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if self.kinds[i] == "b"}

    @cached_property
    def texts(self) -> list[bytes]:
        """What each id stands for in a decoded text."""
        return [bytes([int(p[3:5], 16)]) if kind == "b" else
                p.replace(SPACE, " ").encode() if kind == "n" else b""
                for p, kind in zip(self.pieces, self.kinds, strict=True)]

    def merge(self, text: str, least: int = 1) -> list[str]:
        """Merge neighbours with the best-scored piece first, leftmost of equals, until ``least`` parts are left."""
        parts = list(text)
        while len(parts) > least:
            joined = [self.ids.get(a + b, -1) for a, b in zip(parts, parts[1:])]
            at = max(range(len(joined)), key=lambda i: (joined[i] >= 0, self.scores[joined[i]], -i))
            if joined[at] < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Encoder:
    """Encodes texts with one vocabulary; remembers words between calls."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.pairs = np.full(PAIR_SLOTS, -1)        # each with its answer as the last bit
        self.words_of = _word_pattern(set("".join(vocabulary.ids))).findall
        if odd := next((p for p in vocabulary.ids if self.words_of(p) != [p]), None):
            raise ValueError(f"the vocabulary has a piece that crosses words: {odd!r}")
        # A piece of several characters is merged last from these two.
        self.halves = {p: halves for p in vocabulary.ids if len(halves := vocabulary.merge(p, 2)) <= 2}
        usable = [(p, vocabulary.ids[p]) for p in self.halves]
        self.piece_ids = np.array([i for _, i in usable])
        self.lengths = np.array([len(p) for p, _ in usable])
        self.unknown = vocabulary.kinds.index("x")
        self.alphabet = np.unique(_codes("".join(p for p, _ in usable)))
        self.single = np.isin(self.alphabet, _codes("".join(p for p, _ in usable if len(p) == 1)))
        self.depth = -(-int(self.lengths.max()) // 4)
        rows = _codes("".join(p.ljust(4 * self.depth, "\0") for p, _ in usable))
        self.piece_keys = self._keys(rows)[0].reshape(-1, 4 * self.depth)[:, ::4]

    def _keys(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per position, the next four characters as one number; whether it is a piece alone."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        found = self.alphabet[at] == codes
        small = np.append(np.where(found, at + 2, codes > 0), [0, 0, 0]).astype(np.uint64)
        n, keys = len(codes), np.zeros(len(codes), np.uint64)
        for k in range(4):
            keys = (keys << np.uint64(16)) | small[k:n + k]
        return keys, found & self.single[at]

    def _occurrences(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of every occurrence of a piece in the text."""
        keys = np.append(keys, np.zeros(4 * self.depth, np.uint64))
        size = len(keys) - 4 * self.depth
        # Suffixes in the order of as many characters as the longest piece has.
        suffixes = np.lexsort([keys[4 * k:size + 4 * k] for k in reversed(range(self.depth))])
        low, high = np.zeros(len(self.lengths), np.int64), np.full(len(self.lengths), size)
        for k in range(self.depth):
            # All pieces search at once, each in the range that its characters so far have left.
            longer = np.flatnonzero(self.lengths > 4 * k)
            spare = np.uint64(16) * np.clip(4 * k + 4 - self.lengths[longer], 0, 3).astype(np.uint64)
            want = self.piece_keys[longer, k] >> spare
            bounds = []
            for past_equals in (False, True):
                a, b = low[longer], high[longer]
                while (a < b).any():
                    middle = (a + b) // 2
                    there = keys[suffixes[np.minimum(middle, size - 1)] + 4 * k] >> spare
                    right = (there <= want if past_equals else there < want) & (a < b)
                    a, b = np.where(right, middle + 1, a), np.where(right, b, np.minimum(b, middle))
                bounds.append(a)
            low[longer], high[longer] = bounds
        counts = high - low
        piece = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(piece)) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return suffixes[place], piece

    def _fits(self, before: int, piece: int) -> bool:
        """Whether merging leaves this pair of pieces as it is.

        Takes the merges inside both pieces back, latest first.  Two parts that met at the border
        would have been merged if their piece comes before the merge that ended their meeting.
        """
        ids, scores = self.vocabulary.ids, self.vocabulary.scores
        a, b = self.vocabulary.pieces[before], self.vocabulary.pieces[piece]
        ended, left_first = -np.inf, False
        while True:
            joined = ids.get(a + b)
            if joined is not None and (scores[joined] > ended or left_first and scores[joined] == ended):
                return False
            if len(a) == len(b) == 1:
                return True
            # Of equal merges the right one is the later, and one across the border comes before it.
            left_first = len(a) == 1 or len(b) > 1 and scores[ids[b]] <= scores[ids[a]]
            if left_first:
                ended, b = scores[ids[b]], self.halves[b][0]
            else:
                ended, a = scores[ids[a]], self.halves[a][1]

    def _fitting(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece can follow the one before it, if there is one."""
        pairs = before << 31 | piece
        slots = (before * 92_821 + piece) % len(self.pairs)
        found = self.pairs[slots]
        fits = (found & 1).astype(bool)
        free = (before < 0) | (before == self.unknown) | (piece == self.unknown)
        fits[free] = True
        new = np.flatnonzero((found >> 1 != pairs) & ~free)
        if len(new):
            _, first, same = np.unique(pairs[new], return_index=True, return_inverse=True)
            first = new[first]
            answers = np.array([*map(self._fits, before[first].tolist(), piece[first].tolist())])
            self.pairs[slots[first]] = pairs[first] << 1 | answers
            fits[new] = answers[same]
        return fits

    def _relax(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        codes = _codes("\0".join([*words, ""]))
        sizes = np.array([len(w) + 1 for w in words])
        ends_of_words = np.cumsum(sizes) - 1
        starts_of_words = ends_of_words + 1 - sizes
        keys, alone = self._keys(codes)
        alone[ends_of_words] = True
        strange = np.flatnonzero(~alone)
        starts, piece = self._occurrences(keys)
        ends = np.concatenate([starts + self.lengths[piece], strange + 1])
        ids = np.concatenate([self.piece_ids[piece], np.full(len(strange), self.unknown)])
        starts = np.concatenate([starts, strange])
        # Edges that end equally far into their words do not depend on each other.
        depth = ends - np.repeat(starts_of_words, sizes)[starts]
        order = np.argsort(depth.astype(np.uint16) if sizes.max() < 1 << 16 else depth, kind="stable")
        starts, ends, ids = starts[order], ends[order], ids[order]
        last = np.full(len(codes) + 1, -1)          # the piece that ends at each position, -1 before a word
        came = np.zeros(len(codes) + 1, np.int64)
        low = 0
        for high in np.cumsum(np.bincount(depth)).tolist():
            start, end, piece = starts[low:high], ends[low:high], ids[low:high]
            fits = self._fitting(last[start], piece)
            last[end[fits]], came[end[fits]] = piece[fits], start[fits]
            low = high
        taken, at = np.zeros(len(codes) + 1, bool), ends_of_words
        while len(at):
            taken[at] = True
            at = came[at]
            at = at[last[at] >= 0]
        places = np.flatnonzero(taken)
        found, counts = last[places], np.ones(len(places), np.int64)
        if (missing := found == self.unknown).any():
            raw = [chr(c).encode("utf-8", "replace") for c in codes[places[missing] - 1].tolist()]
            counts[missing] = [*map(len, raw)]
            found, missing = np.repeat(found, counts), np.repeat(missing, counts)
            found[missing] = [self.vocabulary.byte_ids[x] for x in b"".join(raw)]
        stored = found.astype(np.int32).tobytes()
        bounds = 4 * np.cumsum(counts)[np.searchsorted(places, ends_of_words)]
        begin = 0
        for word, stop in zip(words, bounds.tolist(), strict=True):
            self.known[word] = stored[begin:stop]
            begin = stop

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the model's own encoder gives them."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = [self.words_of(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = list({word for found in words for word in found if word not in self.known})
        for part in _slices([len(word) + 1 for word in new], NEW_CHARS) if new else ():
            self._relax(new[part])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32) for w in words]


def decode(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text that ids stand for, without the blank that encoding puts first."""
    text = b"".join(map(vocabulary.texts.__getitem__, ids))
    return text.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """The encoder of this Python worker."""
    return Encoder(vocabulary)


def _slices(sizes: list[int], most: int = SLICE_CHARS) -> Iterator[slice]:
    """Ranges of texts or words that hold up to ``most`` characters, or one longer text."""
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > most:
            yield slice(start, row)
            start, held = row, 0
        held += size
    yield slice(start, len(sizes))


def _encode(vocabulary: Vocabulary, with_decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in batches:
            for part in _slices(pa.compute.utf8_length(batch["text"]).fill_null(0).to_pylist()):
                rows = batch.slice(part.start, part.stop - part.start)
                texts = rows["text"].to_pylist()
                ids = encoder.encode([text or "" for text in texts])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                missing = pa.array([text is None for text in texts], pa.bool_())
                tokens = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])), mask=missing)
                added = {"token_ids": tokens, "n_tokens": pa.array(np.diff(ends).astype(np.int64))}
                if with_decoded:
                    added["decoded"] = pa.array([None if text is None else decode(vocabulary, i.tolist())
                                                 for text, i in zip(texts, ids, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, *added.values()],
                                                 names=[*rows.schema.names, *added])
    return run


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to documents, and on request ``decoded``.

    ``decoded`` is the text that the ids give back.  It equals ``text`` unless that holds
    the character U+2581, which the model reads as a blank.  A null text has null
    ids and no tokens; an empty one has none.  Input columns with the names of
    added ones are replaced.
    """
    docs = docs.drop("token_ids", "n_tokens", "decoded")
    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType())]
    if with_decoded:
        added.append(T.StructField("decoded", T.StringType()))
    return docs.mapInArrow(_encode(vocabulary, with_decoded), T.StructType([*docs.schema, *added]))


def decode_documents(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace or add ``text`` from ``token_ids``; null ids give null."""
    @F.pandas_udf("string")
    def texts(ids):
        return ids.map(lambda x: None if x is None else decode(vocabulary, x.tolist()))
    return tokens.withColumn("text", texts("token_ids"))


def default_model() -> str:
    """The model file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into pieces and decode them again."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_documents(docs, Vocabulary.read(default_model()), with_decoded=True).select(
        "doc_id", "n_tokens", "token_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("exact"), "decoded")
