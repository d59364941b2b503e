"""Queries that run each corpus operator on a full table and replace large outputs with digests."""

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
    to_json,
)

from quaywatch.llm import corpus, web_archives
from quaywatch.llm.decision_list import apply_quality_rules, learn_quality_rules
from quaywatch.llm.hilbert import hilbert_shards
from quaywatch.llm.jaccard_join import JaccardSettings, jaccard_components
from quaywatch.llm.language_id import fit_language_model, identify_languages
from quaywatch.llm.nearest_neighbours import build_index, search
from quaywatch.llm.packing import pack_documents
from quaywatch.llm.quality_classifier import fit_quality_classifier, score_quality
from quaywatch.llm.sentence_pieces import round_trip_pieces
from quaywatch.llm.token_shards import read_token_shards, write_token_shards
from quaywatch.llm.word_tokens import DocumentTokenizer
from quaywatch.scratch import new_scratch_path

END_OF_DOCUMENT_ID = 1
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
NEAR_DUPLICATE_SETTINGS = JaccardSettings(width=4, threshold=Fraction(85, 100))
QUERY_STRIDE = 20
MIN_QUALITY_SCORE = 0.3


def _vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    """Load the tokenizer for packing and token shards, from `$TOKENIZER_DIR` by default."""
    path = _vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    return DocumentTokenizer.load(spark, path, END_OF_DOCUMENT_ID)


def cost_balanced_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per chunk with its checksum."""
    docs = corpus.read_documents(spark, data_dir)
    return pack_documents(docs, word_tokenizer(spark, tokenizer_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and its id and text digests."""
    model_path = _vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    docs = corpus.read_documents(spark, data_dir).select("doc_id", "text")
    return round_trip_pieces(docs, model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 Hilbert-clustered shards of equal row count."""
    sharded = hilbert_shards(
        corpus.read_documents(spark, data_dir), SHARD_DIMENSIONS, SHARDS
    )
    text = coalesce("text", lit(""))
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def learned_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and rules learned from the quality labels."""
    docs = corpus.read_documents(spark, data_dir).select("doc_id", "text")
    rules = learn_quality_rules(docs, corpus.read_labels(spark, data_dir))
    return apply_quality_rules(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read back each record's type, payload size and payload digest.

    Response records are measured from the bytes read. Revisit records have no payload, so their
    declared size and digest are used.
    """
    archive_dir = out_dir or new_scratch_path(spark)
    web_archives.write_archives(corpus.read_pages(spark, data_dir), archive_dir)
    declared_digest = substring_index("declared_digest", ":", -1)
    return web_archives.read_records(
        web_archives.read_index(spark, archive_dir)
    ).select(
        web_archives.extract_page_id("record_id").alias("page_id"),
        coalesce(octet_length("payload"), "declared_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), declared_digest).alias("payload_digest"),
        "record_type",
        web_archives.extract_page_id("refers_to_record").alias("refers_to"),
    )


def token_group_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return jaccard_components(
        corpus.read_documents(spark, data_dir), NEAR_DUPLICATE_SETTINGS
    )


def wavelet_token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    docs = corpus.read_documents(spark, data_dir)
    tokenizer = word_tokenizer(spark, tokenizer_dir)
    manifest = write_token_shards(docs, tokenizer, out_dir or new_scratch_path(spark))
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_shards(manifest).select("doc_id", "start", "n_tokens", checksum)


def adaptive_scan_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, using every twentieth embedding as a query."""
    embeddings = corpus.read_embeddings(spark, data_dir)
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds held out from training."""
    docs = corpus.read_documents(spark, data_dir)
    held_out = corpus.in_fold(2, folds=4)
    model = fit_language_model(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def boosted_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using boosted trees, with one of five folds held out from training."""
    docs = corpus.read_documents(spark, data_dir).select("doc_id", "text")
    held_out = corpus.in_fold(0, folds=5)
    model = fit_quality_classifier(
        docs, corpus.read_labels(spark, data_dir).filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )
