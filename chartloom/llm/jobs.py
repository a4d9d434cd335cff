"""Jobs that run each corpus operator on a full table in a data directory, using the project's standard settings.

The directory must contain the Parquet tables that the job reads: ``documents`` (``doc_id``, ``text``), ``labels``
(``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``), ``embeddings`` (``vec_id``, ``embedding``) or
``pages`` (``page_id``, ``url``, ``html``). Jobs that write files take a new ``output_dir``, which defaults to a path
under ``spark.checkpoint.dir``, and build their result by reading the output back.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.errors import StorageError
from chartloom.llm import bpe, neighbours, quality, warc
from chartloom.llm.byte_vocabulary import load_vocabulary, tokenizer_path
from chartloom.llm.decontamination import find_contamination
from chartloom.llm.licenses import scan_licenses
from chartloom.llm.sharding import shuffle_into_shards
from chartloom.llm.simhash import near_duplicate_groups
from chartloom.llm.subword_model import SubwordModel
from chartloom.llm.token_counts import token_count
from chartloom.llm.token_files import read_token_files, write_token_files
from chartloom.sources.storage import new_temp_folder, repartition_if_small

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if small, for operators that do not shuffle their input."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest other embeddings by cosine similarity for each id divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, k)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    shards: int = 8,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Shuffle documents into shards and return each one's shard, slot, and the size and checksum of its stored text.

    ``law`` is the shard balancing strategy, here ``rows``. Changing the shard count requires a new shuffle, so
    ``grown_shard``, the document's assignment if one shard were added, is null.
    """
    output_path = output_dir or new_temp_folder(spark, "shards")
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded_df = shuffle_into_shards(
        documents, output_path, shards, seed, is_file_scan=True
    )
    return sharded_df.select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than ``limit`` tokens."""
    n_tokens = token_count(
        "text", load_vocabulary(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    )
    df = read_documents(spark, data_dir).select(
        "doc_id", _text_bytes().alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return df.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching benchmark passages, with a digest of the matched item ids."""
    report = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 1,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's start offset, token count and checksum."""
    output_path = output_dir or new_temp_folder(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents, output_path, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id
    )
    tokens_df = read_token_files(spark, output_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write the pages as WARC streams, make them seekable, and return each record's metadata read via the index."""
    output_path = output_dir or new_temp_folder(spark, "archives")
    records = warc.build_page_records(
        read_corpus_table(spark, data_dir, "pages"), captured_at or datetime.now(UTC)
    )
    warc.write_archives(records, f"{output_path}/streams")
    report = warc.normalise_archives(
        spark, f"{output_path}/streams", f"{output_path}/indexed"
    )
    if failure := report.where("error IS NOT NULL").first():
        raise StorageError(f"{failure.archive} cannot be read back: {failure.error}")
    archived_df = warc.read_archives(spark, f"{output_path}/indexed")
    return archived_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching passages."""
    return scan_licenses(read_documents(spark, data_dir))


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> SubwordModel:
    """Train a quality model on ``docs`` using the labels in ``data_dir``, excluding the holdout fold."""
    return quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~_is_holdout())
    )


def score_document_quality(
    spark: SparkSession, data_dir: str, threshold: float = quality.KEEP_THRESHOLD
) -> DataFrame:
    """Return each document's quality score and prediction. Labels of ``held_out`` documents are not trained on."""
    documents = read_documents(spark, data_dir)
    score = quality.quality_score("text", fit_quality_model(spark, documents, data_dir))
    scored_df = documents.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, their count and digest, and the digest of the decoded text."""
    vocabulary = load_vocabulary(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return docs.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("coded")
    ).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("coded.ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text, to validate a tokenizer against a corpus."""
    return encode_and_decode(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _list_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
