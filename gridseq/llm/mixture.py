"""Mix the sources of a corpus to target weights.

Sources in code-point order (null last) weigh 5, 2, 1, 5, 2, 1, ... and share
the corpus's size in words by weight, none taking more than three times what
it has. A document is repeated floor(target / size of its source) times, plus
once more with the remaining fraction as probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridseq.llm.text import WORDS, documents, fraction_of
from gridseq.session import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEEDS = 32
BROADCAST_SOURCES = 10_000
SALTS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _numbered(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 in code-point order, null last, range by range."""
    order = [F.col("source").isNull(), F.col("source")]
    ranges = materialize(sources.repartitionByRange(*order)
                         .withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("range").count()
              .select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return (ranges.withColumn("inside", inside).join(starts, "range")
            .withColumn("number", F.col("start") + F.col("inside") - 1)
            .drop("range", "start", "inside"))


def _with_source(rows: DataFrame, sources: DataFrame, broadcast: bool) -> DataFrame:
    """Attach each source's values to its rows without gathering a source in one task.

    Up to BROADCAST_SOURCES sources are broadcast; more are joined by source
    and salt.
    """
    if broadcast:
        other = F.broadcast(sources.withColumnRenamed("source", "its_source"))
        return rows.join(other, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")
    other = (sources.withColumnRenamed("source", "its_source")
             .withColumn("its_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    return (salted.join(other, F.col("source").eqNullSafe(F.col("its_source"))
                        & (F.col("salt") == F.col("its_salt")))
            .drop("its_source", "salt", "its_salt"))


def _level(sources: DataFrame, total: int) -> float:
    """Words per unit of weight once every capped source has its share.

    Each pass fixes the sources that would exceed their cap and shares the
    rest among the others; the level only rises, so it ends when no further
    source is capped.
    """
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) > F.col("cap") if capped >= 0 else F.lit(False)
        row = sources.agg(F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0)),
                          F.sum(F.when(~full, F.col("weight")))).first()
        if row[0] == capped or not row[2]:
            return level
        capped, level = row[0], (total - row[1]) / row[2]


def _copies() -> Column:
    extra = fraction_of("seed", "id") < F.col("fraction")
    return F.col("whole") + extra.cast("int")


def source_rates(sized: DataFrame, broadcast_sources: int = BROADCAST_SOURCES) -> tuple[DataFrame, bool]:
    """Target and repetition rate of each source of ``sized`` (id, source, size).

    Of SEEDS hash seeds each source uses the one whose drawn copies come
    nearest to its target. Also tells whether the result may be broadcast.
    """
    by_source = _numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") % len(WEIGHTS) + 1).cast("int"))
    sources = materialize(by_source.withColumn("weight", weight)
                          .withColumn("cap", F.col("source_size") * MOST_REPEATS))
    found, total = sources.agg(F.count("*"), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    level = F.lit(float(_level(sources, total)))
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rates = (sources.withColumn("target", target).withColumn("rate", rate)
             .withColumn("whole", F.floor("rate").cast("int"))
             .withColumn("fraction", F.col("rate") - F.col("whole"))
             .select("source", "source_size", "target", "whole", "fraction"))
    small = found <= broadcast_sources
    drawn = [F.sum(F.when(fraction_of(F.lit(seed), "id") < F.col("fraction"), F.col("size")).otherwise(0))
             for seed in range(SEEDS)]
    away = [F.struct(F.abs(s - F.first("fraction") * F.first("source_size")).alias("away"),
                     F.lit(seed).alias("seed")) for seed, s in enumerate(drawn)]
    seeds = _with_source(sized, rates, small).groupBy("source").agg(F.least(*away)["seed"].alias("seed"))
    seeds = seeds.withColumnRenamed("source", "its_source")
    return materialize(rates.join(seeds, F.col("source").eqNullSafe(F.col("its_source")))
                       .drop("its_source")), small


def _sized(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    return materialize(docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"),
                                   word_count(F.col(text)).alias("size")))


def mix_amounts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", broadcast_sources: int = BROADCAST_SOURCES) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns doc_id, size, source_size, target and taken. Null texts have size
    0; a null source is a source like any other; repeated rows are treated
    alike; an empty table gives no rows.
    """
    sized = _sized(docs, doc_id, text, source)
    rates, small = source_rates(sized, broadcast_sources)
    return _with_source(sized, rates, small).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * _copies()).alias("taken"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", broadcast_sources: int = BROADCAST_SOURCES) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, all columns kept."""
    rates, small = source_rates(_sized(docs, doc_id, text, source), broadcast_sources)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(doc_id).alias("id"), F.col(source).alias("source"))
    copies = _with_source(rows, rates, small).withColumn("copies", _copies()).filter("copies > 0")
    return (copies.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("row.*"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words taken of every document when sources are mixed to their weights."""
    return mix_amounts(documents(spark, folder))
