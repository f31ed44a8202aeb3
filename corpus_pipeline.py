"""From raw documents to training ids in five stages.

Each stage takes the session, the documents that the stage before has kept, and
the folder of the other tables.  All but the last return documents with
unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, language_id, pieces, quality_rules, simhash
from tillroll.llm.queries import piece_model, table
from tillroll.session import scratch_path

#: Share of a text's trigrams that its language has to know.
LEAST_LANGUAGE_SCORE = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    cutoffs = quality_rules.fit_cutoffs(docs, table(spark, sf_dir, "labels"))
    return quality_rules.judge(docs, cutoffs).where("kept").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages the documents are marked with."""
    guess = language_id.predictor(language_id.fit(docs))
    return docs.where((guess["lang_pred"] != language_id.UNDETERMINED)
                      & (guess["score"] >= LEAST_LANGUAGE_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.deduplicate(docs, width=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left for training."""
    return pieces.encode_documents(docs, piece_model(), dropout=0.1)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the documents; each result is written to the
    shared folder and read again by the next stage."""
    path, docs = scratch_path(spark, "pipeline"), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
