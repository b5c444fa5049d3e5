"""Corpus pipeline: quality filtering, near-deduplication, substring deduplication, decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last
preserve the input columns. Each stage's output is materialized as Parquet before the next stage reads it, so an
executor failure recomputes at most part of one stage, and an application failure at most one full stage.

Nulls, duplicate rows and extra columns are handled as documented by each operator: the first stage drops null, empty
and very short texts, and the second deduplicates rows. Every stage accepts an empty table.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.files import Folder
from tripstar.llm import byte_bpe, decontamination, quality, simhash, suffix_dedup
from tripstar.llm.jobs import stored
from tripstar.llm.queries import RANK_FILE, read_table
from tripstar.llm.word_cache import get_tokenizer_file
from tripstar.runtime import new_scratch_folder, session_builder

_SOURCE_FILE = "_source.txt"


def _update_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    return _update_n_chars(quality.clean_documents(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated substrings of at least 200 bytes and drop documents with no words left."""
    return _update_n_chars(suffix_dedup.remove_repeats(docs, drop_emptied=True))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, verifying that the ids decode back to the text."""
    encoded_df = byte_bpe.encode(
        docs, byte_bpe.ByteBpe.from_file(get_tokenizer_file(RANK_FILE)), verify=True
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe_encoding", encode_tokens),
]


def _prepare_work_folder(
    spark: SparkSession, sf_dir: str, work_dir: str | None
) -> Folder:
    """Return the stage output folder, recording the input path to prevent resuming with a different input."""
    work_folder = Folder(spark, work_dir or new_scratch_folder(spark, "pipeline"))
    source_path = sf_dir.rstrip("/")
    if not work_folder.exists(_SOURCE_FILE):
        work_folder.publish(_SOURCE_FILE, source_path.encode())
    if (recorded_path := work_folder.first_line(_SOURCE_FILE)) != source_path:
        raise FileExistsError(
            f"{work_folder.path} holds the results for {recorded_path}"
        )
    return work_folder


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Completed output is moved to ``work_dir/<stage name>``; ``work_dir`` defaults to a new scratch folder. Stages with
    existing output are skipped, so an interrupted run can be resumed by rerunning it on the unchanged input.
    """
    work_folder = _prepare_work_folder(spark, sf_dir, work_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not work_folder.exists(name):
            staging_folder = work_folder / f"draft-{uuid.uuid4().hex}"
            stored(stage(spark, docs, sf_dir), staging_folder.path)
            staging_folder.move_to(work_folder / name)
        docs = spark.read.parquet((work_folder / name).path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a folder for the result of each stage; name it again to resume a stopped run",
    )
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    run(spark, args.data_dir, args.output)
    for name, _ in STAGES:
        path = f"{args.output}/{name}"
        print(f"{path}: {spark.read.parquet(path).count():,} documents")


if __name__ == "__main__":
    main()
