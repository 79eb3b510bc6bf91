"""Named queries that run each operator on a full table, `<data_dir>/<name>.parquet`, with default settings."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.llm import (
    exact_dedup,
    language_model,
    licences,
    packing,
    pii,
    quality,
    sentence_pieces,
    simhash,
    url_filter,
)
from kilnhouse.llm.corpus import read_corpus_table
from kilnhouse.llm.piece_transducer import read_piece_model
from kilnhouse.llm.token_shards import TokenShards
from kilnhouse.llm.tokens import DocumentTokenizer, vocabulary_file
from kilnhouse.llm.url_filter import ALLOW, BLOCK, SiteRule
from kilnhouse.session import create_session_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_END_ID, SHARD_END_ID = 2, 0
FOLDS, HELD_OUT_FOLD = 7, 2

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.kilnhouse.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "kilnhouse trial key"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and fall back to the public demo key if it is unset."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return (key or DEMO_PSEUDONYM_KEY).encode()


def load_byte_bpe_tokenizer(
    end_id: int, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    return DocumentTokenizer.from_file(
        vocabulary_file(BYTE_BPE_FILE, tokenizer_dir), end_id
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained on six of seven folds; `held_out` flags the rest."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = language_model.train_language_model(documents.filter(~is_held_out))
    train_tokens = F.lit(model.lexicon.tokens).cast("long").alias("train_tokens")
    scores = language_model.score_documents(documents, model).withColumn(
        "held_out", is_held_out
    )
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the site rules, falling back to rules mined from the labels.

    Labels are per document, so the last number in a page's URL path is used as the `doc_id` join key.
    A page is unwanted if that document is labelled low-quality or toxic.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    path_numbers = F.regexp_extract_all(
        url_filter.extract_path(F.col("url")), F.lit("[0-9]+"), 0
    )
    url_doc_ids = pages.select(
        "url",
        F.try_element_at(path_numbers, F.lit(-1)).try_cast("long").alias("doc_id"),
    )
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS unwanted"
    )
    return url_filter.classify_urls(
        pages, SITE_RULES, url_filter.mine_url_rules(url_doc_ids.join(labels, "doc_id"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict. `base_failed` flags a failed language-independent rule."""
    evaluated = quality.evaluate_quality(read_corpus_table(spark, data_dir))
    base_rule_names = F.lit([rule.name for rule in quality.BASE_RULES])
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    other_cols = (
        name for name in evaluated.columns if name not in (*leading_cols, "kept")
    )
    return evaluated.select(
        *leading_cols,
        F.arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
        *other_cols,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, which is the one with the largest id."""
    return exact_dedup.find_duplicates(read_corpus_table(spark, data_dir)).drop("key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its cluster, using a Hamming distance threshold of 2."""
    clusters = simhash.cluster_near_duplicates(read_corpus_table(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences and licence notices in each document."""
    return licences.scan_licences(read_corpus_table(spark, data_dir))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the pseudonym spans and their count."""
    pseudonymized = pii.pseudonymize(
        read_corpus_table(spark, data_dir), get_pseudonym_key(spark)
    )
    return pseudonymized.withColumn("n_pseudonyms", F.size("spans").cast("long"))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, token count and decoded text."""
    model = read_piece_model(vocabulary_file(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = sentence_pieces.encode_documents(
        read_corpus_table(spark, data_dir), model, decode=True
    )
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        "decoded",
        "round_trip",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        read_corpus_table(spark, data_dir),
        load_byte_bpe_tokenizer(PACKING_END_ID, tokenizer_dir),
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to temporary token shards and read back each document's offset, token count and checksum."""
    shards = TokenShards(spark, create_session_folder(spark, "token-shards"))
    shards.write(
        read_corpus_table(spark, data_dir),
        load_byte_bpe_tokenizer(SHARD_END_ID, tokenizer_dir),
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
