"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its result
is written as Parquet to shared scratch storage, so losing an executor never recomputes an earlier stage.
All stages but the last preserve their input columns, including extra ones. Empty input yields empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.llm import exact_dedup, packing, pii, quality, simhash
from kilnhouse.llm.corpus import read_corpus_table
from kilnhouse.llm.queries import (
    PACKING_END_ID,
    load_byte_bpe_tokenizer,
    get_pseudonym_key,
)
from kilnhouse.session import materialize, written


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass every quality rule. Null and empty texts count as too short; there is no maximum length."""
    return quality.filter_by_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text (ASCII case-insensitive, null as empty), keeping exactly one row with the largest id."""
    return exact_dedup.deduplicate_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per SimHash cluster, choosing the smallest id. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in each text, preserving nulls and updating `n_chars` when the length changes."""
    return pii.with_pseudonyms(docs, get_pseudonym_key(spark), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning one row per chunk with its token ids and their checksum."""
    return packing.pack_documents(
        docs, load_byte_bpe_tokenizer(PACKING_END_ID)
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet` and return the packed pieces.

    A stage's table is removed once the next is written, so scratch space does not gain a corpus with every stage.
    """
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in cleaning_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    written(stage(spark, docs, sf_dir), name)
                )
        return materialize(final_stage(spark, docs, sf_dir))
