"""Predefined queries that run the corpus operators on the ``documents``, ``pages`` and ``benchmark`` tables.

Each query takes ``(spark, data_dir)``, processes the whole table and returns a result for every row, with digests in
place of long texts and arrays. Queries that write files use a new scratch folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import (
    byte_bpe,
    decontamination,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    token_files,
    web_archive,
)
from tripstar.llm.jobs import stored, text_or_empty
from tripstar.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tripstar.llm.word_cache import get_tokenizer_file
from tripstar.runtime import new_scratch_folder

N_SHARDS = 8
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _text_bytes() -> Column:
    return text_or_empty("text").cast("binary")


def slot_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size. ``slot`` is its position in the shard."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(_text_bytes())
    )
    store = sharding.SlotMapStore(spark, new_scratch_folder(spark, "slot-map"))
    return sharding.assign_shards(documents, store, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.ByteBpe.from_file(get_tokenizer_file(RANK_FILE))
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 200-byte substrings, and a digest of the rest."""
    spans = F.col("repeated_spans")
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return suffix_dedup.find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.length(_text_bytes()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(suffix_dedup.remove_spans(_text_bytes(), spans), 256).alias(
            "kept_sha256"
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict, the matching rule, and its host's trust and distrust scores."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum containment score."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it passes, and how much the line-level rules remove."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("failed_rules").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back, and return each page's record metadata and full payload size and digest."""
    folder = new_scratch_folder(spark, "archive")
    web_archive.write_packages(read_table(spark, data_dir, "pages"), folder)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = web_archive.read_records(
        web_archive.read_index(spark, folder)
    ).withColumns(payload_cols)
    resolved_df = web_archive.resolve_revisits(
        stored(records.drop("payload", "url", "date")), list(payload_cols)
    )
    return resolved_df.select("page_id", *payload_cols, "record_type", "refers_to")


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS first_id
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN nullif(first_id, page_id) IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM firsts
"""


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    folder = new_scratch_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, folder, get_tokenizer_file(TOKENIZER_FILE), END_ID
    )
    tokens = token_files.read_token_files(spark, folder, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
