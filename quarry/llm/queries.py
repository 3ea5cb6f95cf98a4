"""The corpus operators applied to whole tables, with results as digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_documents
from quarry.llm.common import held_out
from quarry.llm.embedding_dedup import linked_vectors
from quarry.llm.encoding import read_tokenizer, tokenizer_path
from quarry.llm.fill_in_middle import fill_in_middle, restore
from quarry.llm.language import fit_language, language
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.packing import pack_documents
from quarry.llm.simhash import simhash_groups
from quarry.llm.source_divergence import source_divergence
from quarry.llm.token_counts import read_vocabulary, token_count
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.toxicity import TOXIC_FROM, fit_toxicity, passages
from quarry.session import scratch_dir
from quarry.tables import read_table


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; ids and decoded text as SHA-256."""
    coded = encode_documents(read_table(spark, sf_dir, "documents"), read_tokenizer(tokenizer_path()))
    return coded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document into sequences of 4,096 tokens; ids as CRC-32."""
    packed = pack_documents(read_table(spark, sf_dir, "documents"), read_tokenizer(tokenizer_path()))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity; learn from the labels outside the
    held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), passages(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("found.segments").alias("n_passages"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; learn outside the held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    vocabulary = read_vocabulary(tokenizer_path(name="piece_bpe_32k.model"))
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text"), vocabulary).alias("n_tokens"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in up to two bits."""
    groups = simhash_groups(read_table(spark, sf_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that three or more documents hold; kept text as SHA-256."""
    cleaned = drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id",
        "lines.n_lines",
        "lines.n_dropped",
        F.sha2(F.col("lines.text").cast("binary"), 256).alias("kept_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return linked_vectors(read_table(spark, sf_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put the middle of half of all documents last; the output, and the text
    restored from it, as SHA-256."""
    docs = read_table(spark, sf_dir, "documents")
    made = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    return made.select(
        "doc_id",
        "made.n",
        "made.form",
        "made.prefix_chars",
        "made.middle_chars",
        F.sha2(F.col("made.output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("made.output"), F.col("made.form")).cast("binary"), 256).alias("restored_sha256"),
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of every document as packed blocks and read them
    back; ids as CRC-32."""
    path = scratch_dir(spark, "token-files")
    tokenizer = read_tokenizer(tokenizer_path(name="byte_bpe_50k.json"))
    write_token_files(read_table(spark, sf_dir, "documents"), tokenizer, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def divergent_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each source's word use is from its language's other sources,
    and the terms that set it apart."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
