"""Pipeline from raw documents to packed training sequences. Part of `quaywatch.llm`.

Each stage processes the full output of the previous one. Results are checkpointed as Parquet under
`spark.checkpoint.dir` and read back for the next stage. Every stage evaluates texts without
truncation and returns an empty output for empty input. All stages but the last pass extra columns
through unchanged, regardless of their names; the last ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, struct

from quaywatch.llm import corpus
from quaywatch.llm.decision_list import apply_quality_rules, learn_quality_rules
from quaywatch.llm.jaccard_join import drop_near_duplicates
from quaywatch.llm.language_id import fit_language_model, identify_languages
from quaywatch.llm.packing import pack_documents
from quaywatch.llm.queries import word_tokenizer
from quaywatch.scratch import stored


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside `text`, so operators cannot overwrite its columns."""
    return docs.select(struct("*").alias("document"), "text")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the `lang` column and drop the documents it rejects.

    Null texts, empty texts and ties between languages are dropped, as is every row if none has a
    `lang`. Nulls in other columns are ignored, and duplicate rows are kept or dropped together.
    """
    identified_df = identify_languages(_wrap_rows(docs), fit_language_model(docs))
    return identified_df.filter("NOT rejected").select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or a rule learned from the `labels` in `sf_dir`.

    Null and empty texts are dropped. Without labels only the base rules apply, and an id with
    conflicting labels counts as bad. Nulls in other columns are ignored, and duplicate rows are
    kept or dropped together.
    """
    rules = learn_quality_rules(docs, corpus.read_labels(spark, sf_dir))
    return (
        apply_quality_rules(_wrap_rows(docs), rules).filter("kept").select("document.*")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest `doc_id` in each near-duplicate cluster.

    Documents match when their word 5-gram Jaccard similarity is at least 0.8. If several rows share
    the smallest id, including exact duplicates, one is kept. Null ids sort last. Null and empty
    texts never match, so they are always kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its token ids.

    A null or empty text yields only the end token, and a long text is split into several chunks.
    Ties in length are broken by `doc_id`. Duplicate rows and rows with a null id are all packed.
    """
    return pack_documents(docs, word_tokenizer(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` in `sf_dir` and return the packed chunks."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
