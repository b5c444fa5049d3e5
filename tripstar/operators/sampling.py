"""Deterministic stratified sampling with an exact sample size per region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.labels import normalize_label
from tripstar.operators.relational import (
    join_null_safe,
    repeat_rows,
    with_running_total,
)
from tripstar.runtime import materialized

# The probability that the cutoff leaves a region with too few candidates is below exp(-_SAFETY).
_SAFETY = 40
_CANDIDATES_PER_RANGE = 10_000
# A row with more copies than this is assumed to have one that scores below the cutoff, without hashing each copy.
_COPIES_TRIED_BY_HASH = 1000


def sample_by_region(trips: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Randomly sample ceil(n / ``one_in``) of each region's n rows, without replacement.

    Each row gets a pseudo-random score between 0 and 1 (``lot``), and the lowest scores are selected. The score is a
    hash of the row's values and its index among duplicates, so the sample depends on the data and the seed but not on
    row order or partitioning. Only scores below a cutoff just above the sampling rate are ranked (Meng, 2013), bucketed
    by range so that no task sorts a whole region. Duplicates are counted by hash, so only candidate rows are shuffled
    in full.
    """
    columns = trips.columns
    copies = F.col("copies")
    cutoff = F.col("cutoff")

    def random_score(copy_index: Column) -> Column:
        return (
            F.xxhash64(F.lit(seed), "row_hash", copy_index.cast("long")) / 2.0**64 + 0.5
        )

    strata = materialized(_compute_strata(trips, one_in))
    hashed = trips.withColumns(
        {"row_hash": F.xxhash64(*columns), "stratum": normalize_label("region")}
    )
    hashed = join_null_safe(hashed, strata, ["stratum"])
    any_duplicate_qualifies = F.exists(
        F.sequence(F.lit(2), copies), lambda i: random_score(i) < cutoff
    )
    duplicate_candidates = materialized(
        hashed.groupBy("row_hash")
        .agg(F.count("*").alias("copies"), F.max(cutoff).alias("cutoff"))
        .filter(
            F.when(copies > _COPIES_TRIED_BY_HASH, True).when(
                copies > 1, any_duplicate_qualifies
            )
        )
        .select("row_hash")
    )
    first_copy_qualifies = random_score(F.lit(1)) < cutoff
    distinct_candidates = materialized(
        hashed.filter(first_copy_qualifies)
        .unionByName(
            hashed.filter(~first_copy_qualifies).join(
                duplicate_candidates, "row_hash", "left_semi"
            )
        )
        .groupBy(*hashed.columns)
        .agg(F.count("*").alias("copies"))
    )
    candidates = (
        repeat_rows(distinct_candidates, "copies")
        .withColumn("lot", random_score(F.col("copy")))
        .filter(F.col("lot") < cutoff)
        .withColumns(
            {
                "range": F.floor(F.col("lot") * F.col("size") / _CANDIDATES_PER_RANGE),
                "rows": F.lit(1),
            }
        )
    )
    ranked = with_running_total(
        candidates, "rows", ["stratum"], "range", ["lot", *columns]
    )
    too_few_candidates_error = F.raise_error(
        "the cutoff left too few candidates; draw with another seed"
    )
    quota = F.when(F.col("group_total") >= F.col("quota"), F.col("quota")).otherwise(
        too_few_candidates_error
    )
    return ranked.filter(F.col("running_total") <= quota).select(*columns)


def _compute_strata(trips: DataFrame, one_in: int) -> DataFrame:
    """Compute each region's row count (``size``), sample size (``quota``) and score threshold (``cutoff``)."""
    size = F.count("*")
    quota = F.call_function("div", size + (one_in - 1), F.lit(one_in))
    cutoff = (quota + _SAFETY + F.sqrt(_SAFETY**2 + 2 * _SAFETY * quota)) / size
    by_region = trips.groupBy(normalize_label("region").alias("stratum"))
    return by_region.agg(
        size.alias("size"), quota.alias("quota"), cutoff.alias("cutoff")
    )
