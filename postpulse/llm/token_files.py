"""Token ids of a corpus in packed binary files, written and read by Spark.

A folder holds files of consecutive documents and ``files.json``, which lists them in
order.  A file is a stream of ids cut into blocks of 512.  Each block stores its smallest
id and, for every id, the difference from it in as many bits as nine tenths of them need;
the rest stand in full in the block's list of outliers.  The file ends with its documents,
the byte at which each block starts, and a footer, so any span of ids can be read alone.

    spark.dataSource.register(TokenFiles)
    docs.write.format("token_files").option("tokenizer", file).mode("append").save(path)
    spark.read.format("token_files").load(path)       # doc_id, start, ids

A task writes files of new names, and ``files.json`` comes last: files of failed or
repeated tasks are in no list and count for nothing.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)
from tokenizers import Tokenizer

from postpulse.llm.tables import read_documents
from postpulse.session import fresh_dir

BLOCK = 512                     # ids in a block
COMMON = BLOCK * 9 // 10        # ids of a block that the packed width must fit
IDS_AT_ONCE = 1024 * BLOCK      # ids packed or unpacked together
IDS_PER_FILE = 1 << 26
BYTES_AT_ONCE = 2 << 20         # of text encoded together
KNOWN_WORDS = 120_000           # words whose ids a Python worker remembers, once or twice as many
WORDS_AT_ONCE = 200             # new words encoded as one text
END_ID = 2

HEAD = np.dtype([("lowest", "<u4"), ("width", "<u2"), ("outliers", "<u2")])
OUTLIER = np.dtype([("place", "<u2"), ("value", "<u4")])
DOCUMENT = np.dtype([("end", "<i8"), ("doc_id", "<i8"), ("has_id", "u1")])
FOOTER = np.dtype([("documents", "<i8"), ("ids", "<i8"), ("tables_at", "<i8"), ("mark", "S8")])
MARK = b"TOKENS01"
LIST = "files.json"


def pack(ids: np.ndarray) -> list[bytes]:
    """The blocks of a run of ids; the last one is filled up with its last id."""
    table = np.pad(ids.astype("<u4"), (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    lowest = table.min(axis=1)
    table -= lowest[:, None]
    common = np.partition(table, COMMON, axis=1)[:, COMMON]
    widths = np.frexp(common.astype(np.float64))[1]
    bits = np.unpackbits(table.view(np.uint8).reshape(-1, BLOCK, 4), axis=2, bitorder="little")
    blocks = [b""] * len(table)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        packed = np.packbits(bits[rows, :, :width].reshape(len(rows), -1), axis=1, bitorder="little")
        large = table[rows] >> np.uint64(width) != 0
        for row, body, places in zip(rows, packed, large, strict=True):
            at = np.flatnonzero(places)
            outliers = np.empty(len(at), OUTLIER)
            outliers["place"], outliers["value"] = at, table[row, at]
            head = np.array((lowest[row], width, len(at)), HEAD)
            blocks[row] = head.tobytes() + body.tobytes() + outliers.tobytes()
    return blocks


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at the given bytes of ``data``."""
    raw = np.frombuffer(data, np.uint8)
    heads = raw[starts[:, None] + np.arange(HEAD.itemsize)].view(HEAD)[:, 0]
    table = np.empty((len(starts), BLOCK), "<u4")
    for width in np.unique(heads["width"]):
        rows = np.flatnonzero(heads["width"] == width)
        size = BLOCK * int(width) // 8
        packed = raw[starts[rows, None] + HEAD.itemsize + np.arange(size)]
        bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        table[rows] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
        for row in rows[heads["outliers"][rows] > 0]:
            outliers = np.frombuffer(data, OUTLIER, heads["outliers"][row], starts[row] + HEAD.itemsize + size)
            table[row, outliers["place"]] = outliers["value"]
    return (table + heads["lowest"][:, None]).ravel()


class TokenFileWriter:
    """One file, written from start to end."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.size = out, 0
        self.block_starts: list[int] = []
        self.documents: list[np.ndarray] = []
        self.waiting: list[np.ndarray] = []
        self.ids = self.n_waiting = 0

    def add(self, doc_ids: np.ndarray, has_id: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        rows = np.empty(len(lengths), DOCUMENT)
        rows["end"], rows["doc_id"], rows["has_id"] = self.ids + np.cumsum(lengths), doc_ids, has_id
        self.documents.append(rows)
        self.waiting.append(ids)
        self.ids += len(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= IDS_AT_ONCE:
            self._write_blocks(self.n_waiting // BLOCK * BLOCK)

    def _write_blocks(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        for start in range(0, count, IDS_AT_ONCE):
            blocks = pack(ids[start:min(start + IDS_AT_ONCE, count)])
            self.block_starts.extend(self.size + np.cumsum([0, *map(len, blocks[:-1])]))
            self.size += self.out.write(b"".join(blocks))
        self.waiting, self.n_waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        if self.n_waiting:
            self._write_blocks(self.n_waiting)
        documents = np.concatenate(self.documents)
        self.out.write(documents.tobytes())
        self.out.write(np.array([*self.block_starts, self.size], "<i8").tobytes())
        self.out.write(np.array((len(documents), self.ids, self.size, MARK), FOOTER).tobytes())
        self.out.close()


class TokenFile:
    """One file, open for reading any span of its ids."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        end = source.size() - FOOTER.itemsize
        footer = np.frombuffer(source.read_at(FOOTER.itemsize, end), FOOTER)[0]
        if footer["mark"] != MARK:
            raise ValueError("not a file of packed tokens")
        at, count = int(footer["tables_at"]), int(footer["documents"])
        tables = source.read_at(end - at, at)
        self.documents = np.frombuffer(tables, DOCUMENT, count)
        self.block_starts = np.frombuffer(tables, "<i8", -1, count * DOCUMENT.itemsize)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from position ``first`` to before ``last``."""
        if last <= first:
            return np.empty(0, "<u4")
        blocks = self.block_starts[first // BLOCK:-(-last // BLOCK) + 1]
        data = self.source.read_at(int(blocks[-1] - blocks[0]), int(blocks[0]))
        skipped = first // BLOCK * BLOCK
        return unpack(data, blocks[:-1] - blocks[0])[first - skipped:last - skipped]


@dataclass
class WrittenFiles(WriterCommitMessage):
    partition: int
    files: list[dict]


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the plain path of a folder that all executors reach."""
    return fs.FileSystem.from_uri(path)


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows that hold up to ``BYTES_AT_ONCE`` of text, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
    row = 0
    while row < len(batch):
        stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + BYTES_AT_ONCE, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


class TokenWriter(DataSourceArrowWriter):
    """Encodes the texts of a task's rows and writes them to as many files as they fill."""

    def __init__(self, path: str, tokenizer: str, end_id: int):
        self.path, self.tokenizer, self.end_id = path, tokenizer, end_id

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        system, folder = open_folder(self.path)
        system.create_dir(folder)
        encoder = tokenizer_for(self.tokenizer)
        files: list[dict] = []
        file = None
        for batch in iterator:
            for rows in text_slices(batch):
                if file is None or file.ids >= IDS_PER_FILE:
                    self._finish(file, files)
                    files.append({"name": f"{uuid.uuid4().hex}.tokens"})
                    file = TokenFileWriter(system.open_output_stream(f"{folder}/{files[-1]['name']}"))
                ids, lengths = encoder.encode(rows["text"], self.end_id)
                doc_ids = rows["doc_id"]
                file.add(doc_ids.fill_null(0).to_numpy(), doc_ids.is_valid().to_numpy(zero_copy_only=False),
                         lengths, ids)
        self._finish(file, files)
        return WrittenFiles(TaskContext.get().partitionId(), files)

    @staticmethod
    def _finish(file: TokenFileWriter | None, files: list[dict]) -> None:
        if file is not None:
            file.close()
            files[-1]["ids"] = file.ids

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        """List the files in the order of their partitions, each with its first position."""
        system, folder = open_folder(self.path)
        listed, start = [], 0
        for message in sorted(filter(None, messages), key=lambda m: m.partition):
            for file in message.files:
                listed.append({**file, "start": start})
                start += file["ids"]
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/{LIST}") as out:
            out.write(json.dumps(listed).encode())


def listed_files(path: str) -> list[dict]:
    """``name``, ``start`` (ids in all files before it) and ``ids`` of each file, in order."""
    system, folder = open_folder(path)
    with system.open_input_stream(f"{folder}/{LIST}") as source:
        return json.loads(source.read())


@dataclass
class FilePart(InputPartition):
    name: str
    start: int


class TokenReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[FilePart]:
        return [FilePart(file["name"], file["start"]) for file in listed_files(self.path)] or [FilePart("", 0)]

    def read(self, partition: FilePart) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        system, folder = open_folder(self.path)
        with system.open_input_file(f"{folder}/{partition.name}") as source:
            file = TokenFile(source)
            ends = file.documents["end"]
            row = begin = 0
            while row < len(ends):
                stop = max(row + 1, int(np.searchsorted(ends, begin + IDS_AT_ONCE, side="right")))
                rows = file.documents[row:stop]
                offsets = np.append(begin, rows["end"]) - begin
                ids = file.ids(begin, int(rows["end"][-1])).view("<i4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows["doc_id"], pa.int64(), mask=rows["has_id"] == 0),
                    pa.array(partition.start + begin + offsets[:-1], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))],
                    names=["doc_id", "start", "ids"])
                row, begin = stop, int(rows["end"][-1])


class TokenFiles(DataSource):
    """Spark's access to such a folder."""

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return "doc_id long, start long, ids array<int>"

    def reader(self, schema) -> TokenReader:
        return TokenReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> TokenWriter:
        """Each folder is written once: nothing already there is replaced."""
        system, folder = open_folder(self.options["path"])
        if system.get_file_info(f"{folder}/{LIST}").type != fs.FileType.NotFound:
            raise ValueError(f"{folder} already holds token files")
        return TokenWriter(self.options["path"], self.options["tokenizer"], int(self.options.get("end_id", END_ID)))


class WordTokenizer:
    """Encodes texts through their distinct words.

    For tokenizers that lower-case texts and cut them at white space and between letters and
    punctuation: there, the ids of a text are those of its words in a row.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(file)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for word, i in vocabulary.items() if suffix and word.endswith(suffix)]] = True
        whole, parts = self._ids(["Some Words. And\n more, x"]), self._ids("some words . and more , x".split())
        if whole[0] != b"".join(parts):
            raise ValueError(f"{file} doesn't encode texts word by word")

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<i4").tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _row_of_words(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters alone, encoded as one text and cut where a word ends."""
        ids = self._ids([" ".join(words)])[0]
        ends = 4 * np.flatnonzero(self.ends_word[np.frombuffer(ids, "<i4")]) + 4
        if len(ends) != len(words):     # some word isn't of one piece for the tokenizer
            return self._ids(words)
        return [ids[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _new_words(self, words: list[str]) -> dict[str, bytes]:
        plain, other = [], []
        for word in words:
            (plain if word.isalpha() else other).append(word)
        found = dict(zip(other, self._ids(other), strict=True))
        for start in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[start:start + WORDS_AT_ONCE]
            found.update(zip(part, self._row_of_words(part), strict=True))
        return found

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; those not seen for long are forgotten."""
        if len(self.known) > KNOWN_WORDS:
            self.older, self.known = self.known, {}
        found = [self.known.get(word) or self.older.get(word) for word in words]
        new = self._new_words([word for word, ids in zip(words, found, strict=True) if ids is None])
        found = [new[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]
        self.known.update(zip(words, found, strict=True))
        return found

    def encode(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with ``end_id`` behind it, and how many each has."""
        lower = pc.ascii_lower(texts.fill_null(""))
        apart = pc.replace_substring_regex(lower, r"([a-z])([.,])([ \n])", r"\1 \2\3")
        lists = pc.ascii_split_whitespace(apart)
        words = lists.flatten().dictionary_encode()
        ids = [*self.words(words.dictionary.to_pylist()), np.array([end_id], "<i4").tobytes()]
        ends = np.cumsum(lists.value_lengths().to_numpy())
        order = np.insert(words.indices.to_numpy(), ends, len(ids) - 1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        taken = sizes[order]
        stops = np.cumsum(taken)
        places = np.repeat((np.cumsum(sizes) - sizes)[order] - (stops - taken), taken)
        places += np.arange(len(places))
        return (np.frombuffer(b"".join(ids), "<u4")[places],
                np.diff(stops[ends + np.arange(len(ends))], prepend=0))


@lru_cache(maxsize=1)
def tokenizer_for(file: str) -> WordTokenizer:
    """The tokenizer of this Python worker."""
    return WordTokenizer(file)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode documents and write their ids to the new folder ``path`` in rising order of ``doc_id``.

    ``tokenizer`` is the path of a JSON file of the tokenizers library on every executor.  Each
    text gets ``end_id`` behind it; null and empty ones have that id alone.  Rows without an id
    come first and rows that share one lie side by side, ordered by a hash of their text.
    Other columns are left out.
    """
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    docs.sparkSession.dataSource.register(TokenFiles)
    (ordered.write.format("token_files").option("tokenizer", tokenizer).option("end_id", end_id)
            .mode("append").save(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of each document."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").load(path)


def read_window(path: str, start: int, length: int) -> np.ndarray:
    """Ids from any position of the whole stream, across documents and files, as a trainer draws them."""
    system, folder = open_folder(path)
    parts = [np.empty(0, "<u4")]
    for file in listed_files(path):
        first, last = max(start, file["start"]), min(start + length, file["start"] + file["ids"])
        if first < last:
            with system.open_input_file(f"{folder}/{file['name']}") as source:
                parts.append(TokenFile(source).ids(first - file["start"], last - file["start"]))
    return np.concatenate(parts)


@F.pandas_udf(T.LongType())
def _ids_crc32(ids: pd.Series) -> pd.Series:
    return ids.map(lambda x: zlib.crc32(np.ascontiguousarray(x, "<u4")))


def token_files_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents to packed files, read them back and give a digest of each document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "token_files")
    write_tokens(read_documents(spark, data_dir), tokenizer, path)
    return read_tokens(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), _ids_crc32("ids").alias("ids_crc32"))
