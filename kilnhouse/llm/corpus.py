"""Helpers for reading a corpus and filtering it to the rows an operator selected."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.session import materialize

# Matches a word: a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Maximum number of keys to broadcast. At under 100 bytes per key, the broadcast stays below 200 MB.
BROADCAST_KEYS = 2_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_id() -> Column:
    return F.col("doc_id").cast("long")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    return documents.select(
        document_id().alias("doc_id"), sanitize_text().alias("text"), *extra_cols
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Build a composite key from the id and a hash of the text, since ids may be null or duplicated."""
    return F.struct(
        document_id().alias("doc_id"), F.xxhash64(sanitize_text()).alias("text_hash")
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count materialized, fixed-width `keys` and broadcast them if small enough, to avoid shuffling text in a join."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def filter_by_row_keys(
    documents: DataFrame, all_keys: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one row of `documents`, with all columns, for each `row_key` in the `key` column of `selected_keys`.

    `all_keys` holds the key of every row. Most rows are kept, so the corpus is joined only to keys with rows
    to drop. If those are few enough to broadcast, no text is shuffled; otherwise the join shuffles by key.
    """
    key_stats = all_keys.selectExpr("key", "1 AS copies", "false AS stays").union(
        selected_keys.selectExpr("key", "0", "true")
    )
    key_stats = key_stats.groupBy("key").agg(
        F.sum("copies").alias("copies"), F.max("stays").alias("stays")
    )
    affected_keys = materialize(key_stats.filter("copies > 1 OR NOT stays"))
    keyed_rows = documents.select(row_key().alias("key"), F.struct("*").alias("row"))
    unaffected = keyed_rows.join(
        broadcast_if_small(affected_keys.select("key")), "key", "left_anti"
    )
    duplicates = keyed_rows.join(
        broadcast_if_small(affected_keys.filter("stays").select("key")),
        "key",
        "left_semi",
    )
    return unaffected.union(duplicates.dropDuplicates(["key"])).select("row.*")
