"""SentencePiece encoding that knows which source bytes every piece stands for.

Text is normalised by longest prefix through the model's compiled character
map while the source position of every normalised byte is recorded. The
model's library cuts the text into pieces, and each piece is projected back to
a span of the original bytes. Decoding uses the library too.

Where no piece of the vocabulary reaches across white space and the character
map is empty, the pieces of a word don't depend on its neighbours. Such texts
are cut at white space, and each distinct word is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from forgepulse.llm.word_cache import WordCache, flat, in_portions, in_small_batches, loaded

SPACE = "▁"
WORDS_WITH_SPACES = re.compile(r" +[^ \n]*|\n[^ \n]*")


class CharacterMap:
    """The replacements compiled into a model: a double-array trie and its target strings.

    A trie unit holds a label in its low 8 bits and 31, a leaf flag in bit 8
    and an offset from bit 10, shifted by 8 more if bit 9 is set.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.targets = compiled[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix at a position."""
        if not self.units:
            return None

        def offset(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        node, found = offset(self.units[0]), None
        for i in range(at, len(source)):
            node ^= source[i]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != source[i]:
                break
            node ^= offset(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.targets[start : self.targets.index(b"\0", start)]
        return found

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Replaced text, and for each of its bytes and its end the source position it starts from."""
        if not self.units:
            return source, np.arange(len(source) + 1)
        out, origins, at = bytearray(), [], 0
        while at < len(source):
            lead = source[at]
            length, target = self.longest(source, at) or (0, b"")
            if not length:
                length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                target = source[at : at + length]
            out += target
            origins += [at] * len(target)
            at += length
        return bytes(out), np.array([*origins, len(source)])


class PieceEncoder:
    """Encodes texts with one SentencePiece model and keeps source spans."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = spec.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in spec.pieces])
        self.space = self.library.piece_to_id(SPACE)
        common = all(p.type in (p.NORMAL, p.CONTROL, p.UNKNOWN, p.BYTE) for p in spec.pieces)
        apart = not any(SPACE in p.piece.lstrip(SPACE) or "\n" in p.piece for p in spec.pieces)
        total = any(p.type == p.BYTE for p in spec.pieces) and self.space != self.library.unk_id()
        plain = self.rules.add_dummy_prefix and not self.rules.remove_extra_whitespaces and not self.map.units
        self.by_word = common and apart and total and plain and not spec.trainer_spec.treat_whitespace_as_suffix
        self.cache = WordCache(self._encode_words)

    def source_sizes(self, ids: np.ndarray, sizes: np.ndarray, source: bytes, prefix: bool) -> np.ndarray:
        """Source bytes of every piece; the pieces tile the source.

        ``sizes`` are the pieces' own lengths. ``prefix`` tells whether the
        model puts a space before the text. Where one character became
        several pieces, the last of them takes its bytes.
        """
        normal, origins = self.map.normalise(source)
        spaces = np.frombuffer(normal, np.uint8) == 0x20
        kept = np.ones(len(normal), bool)
        if self.rules.remove_extra_whitespaces:
            kept = ~spaces | np.concatenate([[False], ~spaces[:-1]])
            kept[len(normal.rstrip(b" ")) :] = False
        starts = np.repeat(origins[:-1][kept], np.where(spaces[kept], len(SPACE.encode()), 1))
        if prefix and len(starts):
            starts = np.concatenate([np.zeros(len(SPACE.encode()), starts.dtype), starts])
        ends = np.concatenate([starts, [len(source)]])[np.minimum(np.cumsum(sizes), len(starts))]
        ends[-1:] = len(source)
        return np.diff(ends, prepend=0)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Pieces of words that each follow one space. A word that starts with a
        line break follows its neighbour directly, and the empty word is the space alone."""
        lengths, ids = flat([found or [self.space] for found in self.library.encode(words)])
        direct = np.fromiter((w.startswith("\n") for w in words), bool, len(words))
        kept = np.ones(len(ids), bool)
        kept[(np.cumsum(lengths) - lengths)[direct]] = False
        ids = ids[kept]
        source = "".join(w if d else f" {w}" for w, d in zip(words, direct)).encode("utf-8", "replace")
        return lengths - direct, [ids, self.source_sizes(ids, self.sizes[ids], source, False).astype(np.uint32)]

    def _encode_whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self.library.encode(text, return_type="proto").pieces if text else []
        ids = np.array([p.id for p in found], np.uint32)
        unknown = ids == self.library.unk_id()
        sizes = np.array([len(p.piece.encode()) if u else self.sizes[p.id] for p, u in zip(found, unknown)], np.int64)
        source = text.encode("utf-8", "replace")
        return ids, self.source_sizes(ids, sizes, source, self.rules.add_dummy_prefix).astype(np.uint32)

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Piece ids and their source byte counts for every text. ``texts`` holds no nulls."""
        whole = (texts.to_numpy(zero_copy_only=False) == "") | pc.match_substring(texts, SPACE).to_numpy(zero_copy_only=False) | (not self.by_word)
        loose = ~whole & pc.match_substring_regex(texts, "^ |  ").to_numpy(zero_copy_only=False)
        found: list = [None] * len(texts)
        for i in np.flatnonzero(whole):
            found[i] = self._encode_whole(texts[i].as_py())
        for chosen, split in ((~whole & ~loose, self._words), (loose, self._words_and_spaces)):
            if chosen.any():
                for i, pieces in zip(np.flatnonzero(chosen), self._encode_split(split(texts.filter(pa.array(chosen))))):
                    found[i] = pieces
        return found

    def _encode_split(self, words: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths, columns = self.cache(words.flatten())
        ends = np.cumsum(lengths)[np.cumsum(pc.list_value_length(words).to_numpy(), dtype=np.int64) - 1]
        for start, end in zip([0, *ends[:-1]], ends):
            ids, sizes = (c[start:end].copy() for c in columns)
            sizes[:1] -= 1  # the space before the text isn't in the source
            yield ids, sizes

    @staticmethod
    def _words(texts: pa.Array) -> pa.ListArray:
        return pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")

    @staticmethod
    def _words_and_spaces(texts: pa.Array) -> pa.ListArray:
        """Words that keep all spaces before them but one."""
        words = ([w[w[0] == " " :] for w in WORDS_WITH_SPACES.findall(f" {text}")] for text in texts.to_pylist())
        return pa.array(list(words), pa.list_(pa.string()))


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text, with begin and end ids, and decode it again.

    ``docs`` needs doc_id and text; a null text counts as empty. Output, one row
    per input row: doc_id; ids and source_bytes, little-endian unsigned 32-bit
    integers, one for every id (begin and end stand for no bytes, and the
    others tile the UTF-8 text); decoded, the library's text for the ids.
    An empty table gives no rows. The model file is read on the driver.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(PieceEncoder, model)
        library = encoder.library
        for batch in batches:
            doc_ids, done = batch.column("doc_id"), 0
            for texts in in_portions(batch.column("text")):
                found = [], [], []
                for ids, sizes in encoder.encode(texts):
                    ids = np.concatenate([[library.bos_id()], ids, [library.eos_id()]]).astype("<u4")
                    found[0].append(ids.tobytes())
                    found[1].append(np.pad(sizes, 1).astype("<u4").tobytes())
                    found[2].append(library.decode(ids.tolist()))
                columns = [pa.array(f, t) for f, t in zip(found, (pa.binary(), pa.binary(), pa.string()))]
                yield pa.RecordBatch.from_arrays([doc_ids.slice(done, len(texts)), *columns], ["doc_id", "ids", "source_bytes", "decoded"])
                done += len(texts)

    texts = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, ids binary, source_bytes binary, decoded string")
