"""The corpus pipeline on a small table with odd rows."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    # made-up documents: a text with a private address, an exact copy, one without letters, one without text
    words = [f"word{i % 97}{'abcdefgh'[i % 8]}" for i in range(300)]
    rows = [
        (1, " ".join(words) + " write to ann@mail.example.org", "en", "a", 0), (2, " ".join(words) + " write to ann@mail.example.org", "en", "b", 0),
        (3, "12 34 !!", "en", "a", 8), (4, None, "en", None, 0), (5, " ".join(reversed(words)), None, None, 0), (6, "", "en", "a", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept[:3] == [{1, 2, 5}, {1, 5}, {1, 5}]
    assert kept[3] == kept[4] and kept[3] <= {1, 5}
    masked = spark.read.parquet(f"{tmp_path}/personal data masking").filter("doc_id = 1").first()["text"]
    assert masked.endswith("write to [EMAIL]")
    filled = spark.read.parquet(f"{tmp_path}/language identification").filter("doc_id = 5").first()["lang"]
    assert filled == "en"


def through_all_stages(spark, docs, folder):
    """The output of every stage, by name."""
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{folder}/{name}")
        docs = found[name] = spark.read.parquet(f"{folder}/{name}")
    return found


def test_rows_that_share_or_lack_a_doc_id_stay(spark, tmp_path):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{n}x" for n in rng.integers(0, 10_000, 80)) for _ in range(4)]  # made up for this test
    rows = [(i, t, "en", "a", 0) for i, t in zip((7, 7, None, None), texts)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, n_chars long")
    found = through_all_stages(spark, docs, tmp_path)
    assert sorted(r["text"] for r in found["near-duplicate removal"].collect()) == sorted(texts)
    assert {r["text"] for r in found["source mixing"].collect()} == set(texts)
    assert sorted(found["piece encoding"].select("doc_id").collect(), key=str) == [(7,), (7,), (None,), (None,)]


def test_empty_table_through_all_stages(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert all(out.count() == 0 for out in through_all_stages(spark, docs, tmp_path).values())


def test_whole_run(spark, data_root):
    encoded = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert encoded.columns == ["doc_id", "ids", "source_bytes"]
    assert encoded.filter(F.octet_length("ids") != F.octet_length("source_bytes")).count() == 0 < encoded.count()
