"""Corpus table readers and column helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode_outer,
    isnotnull,
    lit,
    make_valid_utf8,
)

from quaywatch.operators.skew import dimension_join
from quaywatch.scratch import materialize
from quaywatch.sources.inputs import read_input_as_stored


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return read_input_as_stored(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id` and `quality` (1 = good, 0 = bad)."""
    return read_input_as_stored(spark, data_dir, "labels")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: `page_id`, `url` and `html`."""
    return read_input_as_stored(spark, data_dir, "pages")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return read_input_as_stored(spark, data_dir, "embeddings")


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def in_fold(fold: int, folds: int) -> Column:
    """Check whether `doc_id` hashes to the given deterministic fold. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names.

    Passing the struct through a generator prevents the optimizer from inlining it into every filter
    and column that uses one of its fields, so it is evaluated once per row.
    """
    field_names = df.select(struct).schema[0].dataType.names
    nested_df = df.select(
        F.struct("*").alias("row"), explode_outer(array(struct)).alias("new")
    )
    passthrough_cols = (name for name in df.columns if name.lower() not in field_names)
    return nested_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "new.*"
    )


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one `quality` per `doc_id`, using 0 on conflict and ignoring non-binary labels."""
    valid_df = labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `quality` for each labelled document."""
    resolved_labels = materialize(resolve_quality_labels(labels))
    return dimension_join(
        docs.select("doc_id", "text"), resolved_labels, "doc_id", "inner"
    )
