"""Each operator applied to a folder of tables, as ``f(spark, folder)``.

The folder holds ``documents``, ``pages``, ``benchmark``, ``labels`` and
``embeddings`` as Parquet.  Operators that need a tokenizer find its file in the folder named by
the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (decontamination, embedding_links, filter_audit, language_id, lexical_search,
                          pieces, quality_rules, sharding, simhash, toxicity, url_filter, warc)
from tillroll.session import scratch_path

#: URLs that are allowed or blocked whatever the models say.
URL_RULES = (url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"),
             url_filter.Rule("block", "example.org", "/en/1"), url_filter.Rule("allow", "com", "/fr/"),
             url_filter.Rule("block", "com", "/de/"))


#: Rows that Python tasks receive at a time; texts are long, and a batch is held
#: in memory several times over.
BATCH_ROWS = 500


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the tables; from here on the session works in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fold(folds: int):
    """A fixed fold of each document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    cutoffs = quality_rules.fit_cutoffs(docs, table(spark, folder, "labels"))
    return quality_rules.judge(docs, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rule")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them (``held_out``)
    isn't learnt from, so that accuracy can be measured there."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", _fold(5) == 0)
    filters = language_id.fit(docs.where("NOT held_out"))
    return language_id.identify(docs.drop("lang"), filters).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return sharding.shard_documents(table(spark, folder, "documents"), 8)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item whose passage it contains."""
    return decontamination.contaminated_passages(table(spark, folder, "documents"),
                                                 table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of them (``held_out``) isn't
    learnt from."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn(
        "held_out", _fold(3) == 1)
    model = toxicity.fit(docs.where("NOT held_out"), table(spark, folder, "labels"))
    return toxicity.score_documents(docs, model).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"),
                                 URL_RULES).drop("url")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), 4, 4).select(
        "doc_id", "fingerprint", "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, normalise the archives and read every record back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), f"{path}/streams")
    warc.normalise(spark, f"{path}/streams", f"{path}/members")
    return warc.read_pages(spark, f"{path}/members")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, a tenth of the merges skipped."""
    return pieces.encode_documents(table(spark, folder, "documents"), piece_model(), dropout=0.1)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of links and component of every embedding, at a cosine of 0.9."""
    return embedding_links.link_vectors(table(spark, folder, "embeddings"), threshold=0.9)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"),
                                         "item_id", 10)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in all 120 orders."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
