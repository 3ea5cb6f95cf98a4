"""From raw documents to packed training sequences.

Each stage works on all that the one before kept: toxic documents go, then
those in no recognisable language, then lines that many documents repeat,
then near copies; what stays is tokenised and packed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import held_out
from quarry.llm.encoding import read_tokenizer, tokenizer_path
from quarry.llm.language import fit_language, language
from quarry.llm.line_dedup import drop_repeated_lines, orphaned_lines, take_back
from quarry.llm.packing import pack_documents
from quarry.llm.simhash import simhash_groups
from quarry.llm.toxicity import TOXIC_FROM, fit_toxicity, passages
from quarry.operators.relational import own_exchange
from quarry.session import materialize, scratch_dir
from quarry.tables import read_table


# Texts as they were before repeated lines went, for the stage after.
FULL_TEXT = "text_with_repeated_lines"
KNOWN = ("doc_id", "text", "lang", "source", "n_chars", FULL_TEXT)


def others_apart(stage: Callable) -> Callable:
    """The stage with all columns it doesn't know renamed while it runs, so
    that they can't clash with its own."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {c: f"other_column_{i}" for i, c in enumerate(docs.columns) if c not in KNOWN}
        result = stage(spark, docs.withColumnsRenamed(others), sf_dir)
        return result.withColumnsRenamed({hidden: c for c, hidden in others.items()})

    return run


@others_apart
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more; a null text stays."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(passages(docs["text"], model)["score"] < TOXIC_FROM)


@others_apart
def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts, those without
    letters, and those of which the model knows no word and no part of one."""
    model = fit_language(docs.where(~held_out()))
    return docs.where(language(docs["text"], model)["known"])


@others_apart
def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; every document stays, with
    ``n_chars`` brought up to date. Texts that lose lines are also kept whole
    until it is known which documents stay."""
    cleaned = drop_repeated_lines(docs)
    new = {"text": F.col("lines.text"), "n_chars": F.length("lines.text").cast("bigint")}
    full = F.when(F.col("lines.n_dropped") > 0, docs["text"]).alias(FULL_TEXT)
    return cleaned.select(*[new[c].alias(c) if c in new else docs[c] for c in docs.columns], full)


@others_apart
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the greatest id of each group of near copies, as
    repeated lines stay in the greatest id too; rows without an id stay.

    A repeated line whose document goes all the same returns to the greatest
    remaining document that had it, so that it stays once.
    """
    if FULL_TEXT not in docs.columns:  # no lines were taken out
        docs = docs.withColumn(FULL_TEXT, F.lit(None).cast("string"))
    docs = docs.withColumnRenamed(FULL_TEXT, "full_text")
    columns = [c for c in docs.columns if c != "full_text"]
    groups = materialize(simhash_groups(docs).select("doc_id", "component_id"))
    greatest = groups.groupBy("component_id").agg(F.max("doc_id").alias("greatest"))
    copies = materialize(
        groups.join(own_exchange(greatest, "component_id"), "component_id")
        .where("doc_id < greatest").select("doc_id").distinct()
    )
    orphans = orphaned_lines(docs, copies)
    changes = copies.withColumn("orphans", F.lit(None).cast(orphans.schema["orphans"].dataType)).union(orphans)
    changes = own_exchange(changes.select(F.col("doc_id").alias("changed"), "orphans"), "changed")
    left = docs.join(changes, docs["doc_id"] == F.col("changed"), "left").where("changed is null or orphans is not null")
    text = take_back(F.col("text"), F.col("full_text"), F.col("orphans"))
    new = {"n_chars": F.when(F.col("orphans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("bigint"))}
    return left.withColumn("text", text).select(*[new[c].alias(c) if c in new else c for c in columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4,096 tokens."""
    return pack_documents(docs, read_tokenizer(tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("repeated lines", drop_lines),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Between stages the documents are
    written to the shared scratch folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        if number == len(STAGES) - 1:
            return result
        path = f"{folder}/{number}"
        result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
