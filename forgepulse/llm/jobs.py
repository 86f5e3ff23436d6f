"""Runnable jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

Each applies one operator of this package to a whole table and returns a row for
every input row or finding, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import curves, filter_audit, language, licences, manifest, mixing, nearest, neighbours, pieces, private_data
from forgepulse.llm import sharding, simhash, token_files
from forgepulse.session import materialize, new_run_dir
from forgepulse.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2 and 1 takes from every document."""
    return mixing.mix_sources(documents(spark, folder)).select("row.doc_id", "source", "size", "source_size", "target", "taken")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the four plain kinds."""
    plain = private_data.KINDS[:4]
    found = documents(spark, folder).select("doc_id", private_data.find_private_data(F.col("text")).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*plain))
    return found.select("doc_id", *map(counted, plain), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, so that the shards' sizes are nearly equal."""
    return sharding.shard_documents(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside a held-out quarter."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.filter(~held_out))
    predicted = language.identify_languages(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, their source spans and the decoded text."""
    encoded = pieces.encode_pieces(documents(spark, folder), tokenizer_file(PIECE_MODEL))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), F.sha2("source_bytes", 256).alias("spans_sha256"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that is a licence notice, with its family."""
    return licences.find_licences(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, in whole steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    real = embeddings(spark, folder).filter(nearest.usable(F.col("embedding")))
    vectors = materialize(real.select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector")), "nearest-input")
    found = nearest.top_k(vectors, vectors.filter("id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector among those of its label, and whether it is the one to keep."""
    vectors = embeddings(spark, folder).select(F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").alias("vector"))
    found = neighbours.near_duplicate_vectors(vectors).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files and read every document's place and checksum back."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), tokenizer_file(WORD_TOKENIZER), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vectors_along_curves(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest vectors for every twentieth vector."""
    vectors = embeddings(spark, folder).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    return curves.nearest_along_curves(vectors, vectors.filter("id % 20 = 0")).withColumnRenamed("id", "vec_id")


CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents, and the proof of each of them.

    About a fifth is checked with a text in small letters instead of its own, which the proofs must reveal.
    """

    def digest(text):
        return manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = documents(spark, folder).select(
        F.col("source").cast("string").alias("group"), F.col("doc_id").cast("long").alias("id"), digest(F.col("text")).alias("digest"),
        F.when(altered, digest(F.translate("text", CAPITALS, SMALL))).alias("seen"),
    )
    proven = manifest.prove_rows(rows.withColumn("seen", F.coalesce("seen", "digest")))
    return proven.withColumnsRenamed({"id": "doc_id", "proof": "proof_sha256", "folded": "folded_root"})


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from every source, in every order."""
    return filter_audit.audit_filters(documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))
