"""The operators bound to a folder of tables. Each function takes a session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from matchlake.llm import (
    alignment, byte_bpe, grammar_files, languages, manifest, ngram_model, packing, pages, quality_model, similar_texts, syncmers,
    token_counts,
)
from matchlake.session import scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Number of the fold that a document belongs to, from its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def syncmer_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return syncmers.compare_with_next(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; the rows of fold 1 are held out of training."""
    documents = table(spark, root, "documents")
    found = languages.identify(documents, languages.train(documents, fold(3) != 1))
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; the labels of fold 2 are held out of training."""
    documents = table(spark, root, "documents")
    model = quality_model.train(documents, table(spark, root, "labels"), fold(4) != 2)
    return quality_model.score(documents, model, ["doc_id"]).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to compressed files, and read them back."""
    path = scratch_path(spark, "token-ids")
    grammar_files.write_token_files(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), path, end_id=0)
    return grammar_files.read_token_files(spark, path)


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of what they decode to."""
    return byte_bpe.round_trip_digests(table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), 2048, end_id=1)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word n-grams."""
    return similar_texts.similar_groups(table(spark, root, "documents"), words=3, percent=90)


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether the proof still holds for a copy of the documents.

    In every third document of the copy the text's capital letters A-Z are lower-cased.
    """
    documents = table(spark, root, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(fold(3) == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select("doc_id", "lang", manifest.row_digest([*fields, F.col("text")]).alias("digest"),
                              manifest.row_digest([*fields, changed]).alias("copy_digest"))
    folded = manifest.manifest(leaves, "lang", ["doc_id"]).withColumn("folded_root", manifest.fold("copy_digest", "proof"))
    return folded.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", manifest.proof_digest("proof").alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def token_correspondences(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document."""
    return alignment.correspondences(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; the documents of fold 1 are held out of training."""
    return ngram_model.score_texts(table(spark, root, "documents"), fold(5) == 1)
