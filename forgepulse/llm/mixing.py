"""Mix sources to target weights with blocks of equal token counts.

Every source has a target share of the words. Its documents are dealt over
shards and laid out in a seeded order as one line of words, cut into equal
blocks. Blocks are awarded by highest quotients (the Sainte-Laguë rule), first
to sources and then to each source's shards, so quotas are whole blocks that
add up exactly. Within a shard, a seeded run of blocks fills the quota; a quota
beyond the line goes round it again.

Only DataFrame operations are used. The number of shards follows the square
root of the rows, so neither a source's list of shards nor a shard's documents
grow as fast as the table, even if one source holds most of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.ranking import global_rank
from forgepulse.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
#: A whole copy of a document, in the whole numbers that shares are added in.
COPY = 1 << 20


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """source, source_size and target of every source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by weight. A target stops at ``most_repeats`` times its
    source's size, and what is left over is shared again among the others.
    """
    sources = global_rank(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), F.col("source").asc_nulls_last())
    turns = F.array(*(F.lit(float(w)) for w in weights))
    sources = sources.withColumn("weight", F.get(turns, F.col("rank") % len(weights)))
    sources = materialize(sources.withColumn("most", F.col("source_size") * most_repeats), "mix-sources")
    total, all_weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = before = None
    if total:
        level = total / all_weights
    while level != before:
        full = F.col("weight") * level >= F.col("most")
        held, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        before, level = level, (total - held) / open_weight if open_weight else level
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level or 0.0))
    return sources.select("source", "source_size", target.alias("target"))


def award_blocks(parties: DataFrame, within: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``quota``: whole blocks awarded to each party by the highest quotients claim / (2k + 1).

    ``parties`` has claim (double) and blocks (all blocks to award among the
    parties with equal ``within`` columns). A party's quota can differ from its
    proportional share only within the rounding of all parties, so quotients
    are compared for the few blocks between those bounds alone.
    """
    group = Window.partitionBy(*within) if within else None

    def total(value: Column) -> Column:
        return F.sum(value).over(group)

    if group is None:
        claims, count = parties.agg(F.sum("claim"), F.count(F.lit(1))).first()
        bounded = parties.withColumns({"_claims": F.lit(claims or 0.0), "_count": F.lit(count)})
    else:
        bounded = parties.withColumns({"_claims": total(F.col("claim")), "_count": F.count(F.lit(1)).over(group)})
    share = F.when(F.col("_claims") > 0, F.col("claim") / F.col("_claims")).otherwise(0.0)
    sure = F.floor(share * (F.col("blocks") - F.col("_count") / 2) + 0.5) - 1
    most = F.ceil(share * (F.col("blocks") + F.col("_count") / 2) + 0.5)
    bounded = bounded.withColumns({"_sure": F.greatest(sure, F.lit(0)), "_most": F.greatest(most, F.lit(1))})
    if group is None:
        given = bounded.agg(F.sum("_sure")).first()[0] or 0
        bounded = bounded.withColumn("_left", F.col("blocks") - given)
    else:
        bounded = bounded.withColumn("_left", F.col("blocks") - total(F.col("_sure")))
    asked = bounded.withColumn("_k", F.explode(F.sequence("_sure", F.greatest("_sure", "_most"))))
    asked = asked.withColumn("_quotient", F.col("claim") / (2 * F.col("_k") + 1))
    by_quotient = (F.col("_quotient").desc(), *(F.col(c).asc_nulls_last() for c in order), F.col("_k").asc())
    if group is None:
        ranked = global_rank(asked, *by_quotient, name="_place")
    else:
        ranked = asked.withColumn("_place", F.row_number().over(group.orderBy(*by_quotient)) - 1)
    won = F.count_if((F.col("_place") < F.col("_left")) & (F.col("claim") > 0))
    return ranked.groupBy(*parties.columns, "_sure").agg(won.alias("_won")).withColumn("quota", F.col("_sure") + F.col("_won")).drop("_sure", "_won")


def _measured(docs: DataFrame, kept: Sequence[str], seed: int) -> DataFrame:
    row = F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row")
    measured = docs.select(row, F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    return measured.withColumn("place", F.xxhash64("row.doc_id", F.lit(seed)))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: int = 3,
    block_words: int = 32,
    seed: int = 17,
    kept: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` needs doc_id, text and source. Output, one row per input row:
    ``row`` (a struct of the ``kept`` columns), source, size (words; 0 for a null
    or blank text), source_size, target (words of its source in the mix) and
    taken (repeats counted, ``most_repeats`` times the size at most). A null
    source is a source of its own, the last. Equal input and seed give equal
    output; rows with equal doc_id and size may take each other's places. An
    empty table gives no rows.
    """
    return _taken(docs, weights, most_repeats, block_words, seed, kept).drop("shard", "place")


def _taken(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, block_words: int = 32, seed: int = 17, kept: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The rows of ``mix_sources`` with their shard and place."""
    narrow = materialize(_measured(docs, ("doc_id",), seed), "mix-sizes")
    shards = max(1, round(narrow.count() ** 0.5))
    shard = F.pmod("place", F.lit(shards)).alias("shard")
    targets = materialize(source_targets(narrow, weights, most_repeats), "mix-targets")
    cells = narrow.groupBy("source", shard).agg(F.sum("size").alias("words"))
    cells = cells.withColumn("line", F.ceil(F.col("words") / block_words))
    cells = cells.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    cells = materialize(cells.withColumn("claim", rate * F.col("line")), "mix-cells")

    claims = cells.groupBy("source").agg(F.sum("claim").alias("claim"))
    blocks = round(claims.agg(F.sum("claim")).first()[0] or 0)
    by_source = award_blocks(claims.withColumn("blocks", F.lit(blocks)), (), ("source",))
    by_source = by_source.select(F.col("source").alias("_source"), F.col("quota").alias("blocks"))
    parties = cells.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    quotas = award_blocks(parties, ("source",), ("shard",))
    quotas = materialize(
        quotas.select(
            F.col("source").alias("_source"), F.col("shard").alias("_shard"), "source_size", "target", "words", "line",
            F.least(F.col("quota"), F.col("line") * most_repeats).alias("quota"),
        ),
        "mix-quotas",
    )

    rows = narrow if tuple(kept) == ("doc_id",) else _measured(docs, kept, seed)
    rows = rows.select("*", shard)
    laid = Window.partitionBy("source", "shard").orderBy("place", "row.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum("size").over(laid))
    rows = rows.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    line = F.greatest("line", F.lit(1))
    rows = rows.withColumns({
        "passes": F.floor(F.col("quota") / line),
        "rest": F.col("quota") % line,
        "first": F.pmod(F.xxhash64("source", "shard", F.lit(seed)), line),
    })
    run_start = F.col("first") * block_words
    run_end = F.least((F.col("first") + F.col("rest")) * block_words, F.col("words"))
    round_end = F.greatest(F.col("first") + F.col("rest") - F.col("line"), F.lit(0)) * block_words

    def chosen_before(at: Column) -> Column:
        return F.greatest(F.least(at, run_end) - run_start, F.lit(0)) + F.least(at, round_end)

    taken = F.col("passes") * F.col("size") + chosen_before(F.col("end")) - chosen_before(F.col("end") - F.col("size"))
    return rows.select("row", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), "shard", "place")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with the columns of ``docs``.

    Documents stay whole. Shares of a copy add up along the whole source, from
    a seeded start, and a document gets a copy wherever the sum passes a whole
    number, so what one loses to rounding another gains, and a document of any
    length is taken as often as its share says. Documents without words are
    left out.
    """
    mixed = _taken(docs, kept=docs.columns, **options).filter("size > 0")
    mixed = mixed.withColumn("share", F.round(F.col("taken") / F.col("size") * COPY).cast("long"))
    by_shard = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    start = F.pmod(F.xxhash64("source", F.lit(options.get("seed", 17))), F.lit(COPY))
    shards = mixed.groupBy("source", "shard").agg(F.sum("share").alias("shares"))
    shards = shards.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), (start + F.coalesce(F.sum("shares").over(by_shard), F.lit(0))).alias("before"))
    laid = Window.partitionBy("source", "shard").orderBy("place", "row.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    mixed = mixed.withColumn("until", F.sum("share").over(laid))
    mixed = mixed.join(shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    until = F.col("before") + F.col("until")
    copies = (F.floor(until / COPY) - F.floor((until - F.col("share")) / COPY)).cast("int")
    return mixed.filter(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select("row.*")
