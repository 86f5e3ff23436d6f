"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles get fingerprints that differ in
few bits. Fingerprints within ``max_bits`` of each other are found without
comparing all pairs: the 64 bits are cut into segments, and two fingerprints
within the distance must nearly agree on at least one segment. Every
fingerprint is stored under its own segments, and looks up the small Hamming
ball around each of them; the complete distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.graph import connected_components
from forgepulse.session import materialize

BITS = 64
HASH_SEED = 42
#: Shingle hashes counted at once, which bounds the memory of a very long text.
COUNTED_AT_ONCE = 1 << 16
#: The eight bits of every octet, lowest first.
OCTET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles.

    A-Z are lower-cased and words are split at ASCII white space. Repeated
    shingles count repeatedly. A text with fewer words than a shingle is one
    shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(len(words) - shingle_words + 1, 1)
    starts, ends = starts[:last], ends[-last:]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, last, COUNTED_AT_ONCE):
        pieces = map(joined.__getitem__, map(slice, starts[i : i + COUNTED_AT_ONCE].tolist(), ends[i : i + COUNTED_AT_ONCE].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64)
        octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.concatenate([np.bincount(octets[:, k], minlength=256) @ OCTET_BITS for k in range(8)])
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def fingerprint_links(prints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has distinct, non-null ``fingerprint`` values. With ``max_bits``
    = 3 and two segments, at least one segment of such a pair differs in one
    bit or none. Of two segments that differ in one bit, one has it unset, so
    looking up the segment itself and each of its unset bits switched on
    finds the pair from one side or the other.

    The lookups are many times larger than Spark estimates from the stored
    fingerprints, so the join is told to sort both sides and not to broadcast one.
    """
    if max_bits // segments > 1:
        raise ValueError("more segments are needed: each may differ in one bit at most")
    width = BITS // segments
    mask = (1 << width) - 1

    def segment(k: int):
        return F.shiftrightunsigned("fingerprint", k * width).bitwiseAND(F.lit(mask))

    entries = F.array(*(F.struct(F.lit(k).alias("k"), segment(k).alias("value")) for k in range(segments)))
    table = prints.select("fingerprint", F.inline(entries))
    bits = F.array(*(F.lit(0 if i < 0 else 1 << i).cast("long") for i in range(-1, width if max_bits >= segments else 0)))
    ball = table.select(F.col("fingerprint").alias("near"), "k", "value", F.explode(bits).alias("bit"))
    ball = ball.filter(F.col("value").bitwiseAND(F.col("bit")) == 0)
    ball = ball.select("near", "k", F.col("value").bitwiseOR(F.col("bit")).alias("value"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    pairs = table.join(ball.hint("merge"), ["k", "value"]).filter((F.col("fingerprint") != F.col("near")) & (distance <= max_bits))
    return pairs.select(F.least("fingerprint", "near").alias("a"), F.greatest("fingerprint", "near").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Output,
    one row per input row: doc_id, fingerprint (16 lowercase hex digits) and
    component_id, the least doc_id reachable over fingerprints that differ in
    at most ``max_bits`` bits. Documents with equal fingerprints are one vertex
    of the graph, however many there are. Rows with a null doc_id keep their
    place in the output but never name a component that has a numbered document.
    Null and empty texts share fingerprint 0. An empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash-prints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    components = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits), "a", "b")
    linked = classes.join(components.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("component", F.coalesce("component", "fingerprint"))
    linked = materialize(linked.select("fingerprint", "component", "first_id"), "simhash-linked")
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(linked.join(least, "component").select("fingerprint", "component_id"), "simhash-named")
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
