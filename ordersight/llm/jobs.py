"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds ``documents``, ``benchmark``, ``pages``, ``conversations`` and
``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import archives, best_fit, decontamination, language, neighbours, packing, scoring, secrets, simhash, substrings


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (3-word shingles, 3 differing bits)."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle_words=3, distance=3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a 10-word window of a benchmark item, and the items found."""
    return decontamination.contamination_report(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), width=10
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model learned from two thirds of them."""
    return language.identify_languages(_table(spark, data_dir, "documents"), folds=3, held_out=1)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of all documents packed into 2,048-token sequences.

    The vocabulary is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR``
    names, unless another file is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), path, length=2048, end_id=1)


def packed_online(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of all documents packed into few 4,096-token sequences as they are read; vocabulary as above."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return best_fit.pack_online(_table(spark, data_dir, "documents"), path, length=4096, end_id=1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a 50-word passage of an earlier one, and a digest of the rest."""
    cut = substrings.remove_repeated_passages(_table(spark, data_dir, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known forms and the places of all."""
    return secrets.secret_report(_table(spark, data_dir, "documents"), rate=0.05)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives under the work folder and read back."""
    return archives.archive_round_trip(_table(spark, data_dir, "pages"), least_bytes=100)


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings of one label with a cosine of 0.98 or more."""
    return neighbours.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.98)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from six sevenths of them."""
    taught = language.outside_fold(F.col("doc_id"), folds=7, held_out=2)
    return scoring.score_texts(_table(spark, data_dir, "documents"), ~taught)
