"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import alignment, bpe, decontamination, hard_negatives, jaccard_join, kneser_ney, neighbours, packing, quality, secrets, sharding, token_counts, urls


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sampled_splitter_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in forty shards of near equal size."""
    return sharding.shard_documents(read_table(spark, root, "documents"))


def whole_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all documents, and whether they pass a context of 4096."""
    return token_counts.document_token_counts(read_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))


def prefix_encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded and decoded, with digests of both."""
    return bpe.encoding_digests(read_table(spark, root, "documents"), vocabulary("word_bpe_49k.json"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    return quality.judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which page URLs to keep, by rules and by a language model of URLs."""
    return urls.judge_page_urls(read_table(spark, root, "pages"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_text_groups(read_table(spark, root, "documents"), width=3, percent=90)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents."""
    return secrets.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))


def packed_token_rows(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return packing.pack_documents(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in all documents."""
    return alignment.align_tokenizers(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of all documents, by a model of four fifths of them."""
    return kneser_ney.held_out_scores(read_table(spark, root, "documents"))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings that lie close below the nearest of the same label, for every fiftieth one."""
    return hard_negatives.hard_negatives(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
