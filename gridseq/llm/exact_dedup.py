"""Exact duplicates: documents whose texts are equal up to white space.

Copies are merged in three steps, each comparing whole normalized texts:
within every task, within salted parts of each digest, and across the salts.
A text with very many copies therefore reaches the last step as one row per
salt, however differently the copies are spaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseq.llm.text import SPACES, documents

ROWS_PER_SALT = 10_000


def normalized(text: Column) -> Column:
    """Text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _merged_by_salt(docs: DataFrame, doc_id: str, text: str, rows_per_salt: int, *found: Column) -> DataFrame:
    """One row per salt and normalized text ``body``, with its digest and the aggregates ``found``.

    They can use the input rows under names of our own: ``who`` orders rows by
    id, those without an id last; ``row`` has the other columns and, where
    normalizing changed the text, its original as ``spelled``.
    """
    salts = max(1, math.ceil(docs.count() / rows_per_salt))
    original, body = F.col(text), normalized(F.col(text))
    rows = docs.select(
        F.struct(F.col(doc_id).isNull().alias("missing"), F.col(doc_id).alias("id")).alias("who"),
        F.struct(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("others"),
                 original.isNull().alias("was_null"),
                 F.when(original != body, original).alias("spelled")).alias("row"),
        body.alias("body"), F.sha2(body, 256).alias("digest"),
        F.pmod(F.xxhash64(doc_id), F.lit(salts)).alias("salt"))
    return rows.groupBy("digest", "salt", "body").agg(*found)


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """For every input row, the row of its group of equal texts that stays.

    Returns doc_id, keep_id (smallest id of the group), group_size, kept and
    text_sha256 (digest of the normalized text). Null texts count as empty
    and form one group. Rows without an id rank last. Of rows that repeat
    both id and text exactly one is kept. An empty table gives no rows.
    """
    merged = (_merged_by_salt(docs, doc_id, text, rows_per_salt, F.sort_array(F.collect_list("who")).alias("ids"))
              .select("digest", "body", "ids", F.col("ids")[0].alias("first"),
                      F.xxhash64("body").alias("variant")))
    groups = (merged.groupBy("digest", "body")
              .agg(F.min("first").alias("keep"), F.sum(F.size("ids")).alias("group_size"),
                   F.min(F.struct("first", "variant")).alias("winner"),
                   F.collect_list(F.struct("first", "variant")).alias("parts"))
              .select("keep", "group_size", "winner", F.explode("parts").alias("part")))
    rows = (merged.select("digest", "ids", F.struct("first", "variant").alias("part"))
            .join(groups, "part")
            .select("*", F.posexplode("ids").alias("at", "who")))
    return rows.select(
        F.col("who.id").alias("doc_id"), F.col("keep.id").alias("keep_id"), "group_size",
        ((F.col("part") == F.col("winner")) & (F.col("at") == 0)).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """The rows that :func:`exact_groups` keeps, with all columns of the input."""
    merged = _merged_by_salt(docs, doc_id, text, rows_per_salt,
                             F.min_by("row", "who").alias("row"), F.min("who").alias("who"))
    stays = (merged.repartition("digest").groupBy("digest", "body")
             .agg(F.min_by("row", "who").alias("kept")))
    return stays.select(*[
        F.when(~F.col("kept.was_null"), F.coalesce("kept.spelled", "body")).alias(c) if c == text
        else F.col(f"kept.others.`{c}`").alias(c) for c in docs.columns])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document of equal text that stays in its place."""
    return exact_groups(documents(spark, folder))
