"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame; ``run`` writes every stage's result below the session's shared folder
and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import jobs, language, mixing, pieces, private_data, simhash
from forgepulse.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give documents without a ``lang`` the predicted one, and leave out those without a language.

    A null text and one without letters have no language. If no document has a
    known language to learn from, all texts with letters stay as they are.
    """
    model = language.fit_languages(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    found = language.identify_languages(rows, model).filter(F.col("lang_pred") != language.UNKNOWN)
    return found.select("row.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of every near-duplicate component, one without a doc_id only where none has one.

    Rows are told apart by their place in the table, so documents that share a
    doc_id, or have none, are judged by their texts like all others.
    """
    placed = materialize(docs.select(F.monotonically_increasing_id().alias("place"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), "corpus-placed")
    components = simhash.near_duplicates(placed.select(F.col("place").alias("doc_id"), "row.text"))
    members = placed.select("place", "row.doc_id").join(components.select(F.col("doc_id").alias("place"), "component_id"), "place")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "place"))["place"]
    first = members.groupBy("component_id").agg(least.alias("place")).select("place")
    return placed.join(first, "place", "left_semi").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of every piece of personal data in its place."""
    return private_data.mask_private_data(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the target weights of the sources ask for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the source bytes of each piece."""
    return pieces.encode_pieces(docs, jobs.tokenizer_file(jobs.PIECE_MODEL)).select("doc_id", "ids", "source_bytes")


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
