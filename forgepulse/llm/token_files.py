"""Token ids in compressed binary files, and back.

Ids are laid out in ascending document order and cut into blocks of equal
length. Each block is transposed into byte planes: first the lowest byte of
every id, then the next one. Bytes of one plane resemble each other more than
the bytes of an id do, so each plane is compressed by itself. An index of the
planes lets a reader fetch any block alone.

A file is a row of a Parquet table that Spark writes and reads, which works on
every store that Spark reaches and leaves no trace of tasks that were run twice.
"""

from __future__ import annotations

import gc
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgepulse.llm.word_cache import WordCache, flat, in_portions, loaded

MAGIC = b"TOKPLANE"
HEADER = struct.Struct("<8sIQ")  # magic, ids in a block, ids in the file
PLANES = 4
BLOCK_IDS = 1 << 16
#: Bytes of text encoded at once; larger portions repeat more of their words.
PORTION = 4_000_000
#: Small Latin letters that Unicode's normal form leaves as they are.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Signs that end a word after one of these letters. An apostrophe can belong to the letters that follow it.
ENDING_SIGNS = r"([a-zß-öø-ÿ])([!-&(-/:-@\[-`{-~]+) "


def pack(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """A file: header, the compressed size of every plane of every block, and the planes."""
    compressor, planes = zstandard.ZstdCompressor(level=3), []
    for start in range(0, len(ids), block_ids):
        octets = ids[start : start + block_ids].astype("<u4").view(np.uint8).reshape(-1, PLANES)
        planes += [compressor.compress(np.ascontiguousarray(octets[:, k]).tobytes()) for k in range(PLANES)]
    index = np.fromiter(map(len, planes), "<u4", len(planes)).tobytes()
    return b"".join([HEADER.pack(MAGIC, block_ids, len(ids)), index, *planes])


def unpack(file: bytes, first_block: int = 0, blocks: int | None = None) -> np.ndarray:
    """The ids of a file, or of a run of its blocks."""
    magic, block_ids, total = HEADER.unpack_from(file)
    if magic != MAGIC:
        raise ValueError("not a token file")
    count = -(-total // block_ids)
    index = np.frombuffer(file, "<u4", count * PLANES, HEADER.size).astype(np.int64)
    starts = HEADER.size + 4 * len(index) + np.cumsum(index) - index
    last = count if blocks is None else min(count, first_block + blocks)
    decompressor, out = zstandard.ZstdDecompressor(), [np.zeros(0, np.uint32)]
    for block in range(first_block, last):
        planes = range(block * PLANES, (block + 1) * PLANES)
        octets = [np.frombuffer(decompressor.decompress(file[starts[p] : starts[p] + index[p]]), np.uint8) for p in planes]
        out.append(np.stack(octets, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(out)


class WordTokens:
    """Encodes texts with a tokenizer that ignores case and never looks across white space."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        self.library = Tokenizer.from_buffer(definition)
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values() if t.special]
        self.model = self.library.model
        forms = {letter: "".join(piece for piece, _ in self._pieces(letter)) for letter in LETTERS}
        if [piece for piece, _ in self._pieces(LETTERS)] != ["".join(forms.values())]:
            forms = {}  # this tokenizer doesn't take letters one by one
        self.letters, self.forms = frozenset(forms), str.maketrans(forms)
        self.cache = WordCache(self._encode_words, most=96 << 20)

    def _encode_word(self, word: str) -> list[int]:
        """A word of small Latin letters alone reaches the tokenizer's model in the letters' own forms, which saves most of the library's work."""
        if word and self.letters.issuperset(word):
            return [token.id for token in self.model.tokenize(word.translate(self.forms))]
        if any(s in word for s in self.specials):
            return self.library.encode(word, add_special_tokens=False).ids
        return [token.id for piece, _ in self._pieces(word) for token in self.model.tokenize(piece)]

    def _pieces(self, word: str) -> list[tuple[str, tuple[int, int]]]:
        return self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        gc.disable()  # so many small lists would set off collections that find nothing
        try:
            lengths, ids = flat(list(map(self._encode_word, words)))
        finally:
            gc.enable()
        return lengths, [ids]

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """White-space separated words, in fewer forms: A-Z are lower-cased, and signs that end a word
        stand alone. The tokenizer makes the same tokens of them. Texts with special tokens stay as they are."""
        texts = pc.replace_substring(texts, "\n", " ")
        lowered = pc.ascii_lower(texts)
        plain = pc.replace_substring_regex(lowered, ENDING_SIGNS, r"\1 \2 ")
        for special in self.specials:
            plain = pc.if_else(pc.match_substring(lowered, special.lower()), texts, plain)
        return pc.split_pattern(plain, " ")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of every text, and all ids in a row. ``texts`` isn't empty and holds no nulls."""
        words = self._words(texts)
        lengths, (ids,) = self.cache(words.flatten())
        last_words = np.cumsum(pc.list_value_length(words).to_numpy(), dtype=np.int64)
        return np.diff(np.concatenate([[0], np.cumsum(lengths)])[last_words], prepend=0), ids


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2, file_ids: int = 4_000_000) -> None:
    """Encode every text, append ``end_id`` and write all ids in ascending doc_id order.

    ``docs`` needs doc_id and text; a null text counts as empty and a null doc_id
    comes first; rows that share a doc_id follow each other in no fixed order. The tokenizer's definition must ignore case, and drop white
    space before it forms tokens. Files hold whole documents and are closed at ``file_ids`` ids.
    The table at ``path`` has part and number (the order of the files), first (ids
    before it in its part), doc_ids, lengths and file. An empty table gives no files.
    """
    with open(tokenizer_path, "rb") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = loaded(WordTokens, definition)
        part, number, first = None, 0, 0
        held: tuple[list, list, list] = [], [], []

        def closed() -> pa.RecordBatch:
            nonlocal number, first
            doc_ids, lengths, ids = pa.concat_arrays(held[0]), np.concatenate(held[1]), np.concatenate(held[2])
            row = {"part": part, "number": number, "first": first, "doc_ids": doc_ids.to_pylist(), "lengths": lengths.tolist(), "file": pack(ids)}
            number, first = number + 1, first + len(ids)
            for kept in held:
                kept.clear()
            return pa.RecordBatch.from_pylist([row], schema=FILES)

        for batch in batches:
            done = 0
            for texts in in_portions(batch.column("text"), PORTION):
                part = batch.column("part")[0].as_py()
                lengths, ids = tokens.encode(texts)
                held[0].append(batch.column("doc_id").slice(done, len(texts)))
                held[1].append(lengths + 1)
                held[2].append(np.insert(ids, np.cumsum(lengths), end_id))
                done += len(texts)
                if sum(map(len, held[2])) >= file_ids:
                    yield closed()
        if held[0]:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    schema = "part int, number int, first long, doc_ids array<long>, lengths array<long>, file binary"
    ordered.mapInArrow(run, schema).write.parquet(path)


FILES = pa.schema({
    "part": pa.int32(), "number": pa.int32(), "first": pa.int64(),
    "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "file": pa.binary(),
})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a table of token files: doc_id, start (ids of all documents
    before it), n_tokens and ids (little-endian unsigned 32-bit integers)."""
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("own"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                lengths = np.array(row["lengths"], np.int64)
                ends, stored = np.cumsum(lengths), unpack(row["file"]).astype("<u4").tobytes()
                starts = ends - lengths
                ids = [stored[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [row["doc_ids"], row["before"] + row["first"] + starts, lengths, ids]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "n_tokens", "ids"])

    return files.join(F.broadcast(parts), "part").select("before", "first", "doc_ids", "lengths", "file").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary"
    )
