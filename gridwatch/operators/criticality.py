"""The criticality workbook: which sets matter.

The workbook is a dimension: it grows with the number of sets, never with the
number of occurrences.  Joins against it name no broadcast hint; Spark's
planner broadcasts it when its measured size is under
`spark.sql.autoBroadcastJoinThreshold` and shuffles (with adaptive skew
handling) beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.functions import flag_text, is_critical_flag, set_name, whole_minutes
from gridwatch.functions.scan import rank_descending


def normalised_matrix(matrix: DataFrame) -> DataFrame:
    """Workbook rows with a canonical key, the compared flag text and whether
    the row marks its set critical."""
    return matrix.select(
        set_name(F.col("conjunto")).alias("conjunto"),
        flag_text(F.col("critico")).alias("flag"),
        is_critical_flag(F.col("critico")).alias("critical"),
    )


def critical_sets(matrix: DataFrame) -> DataFrame:
    """Distinct non-null set names with at least one critical row."""
    return (
        normalised_matrix(matrix)
        .filter(F.col("critical") & F.col("conjunto").isNotNull())
        .select("conjunto")
        .distinct()
    )


def matrix_conflicts(matrix: DataFrame) -> DataFrame:
    """Keys listed more than once, with their flag texts and whether the rows
    disagree on criticality."""
    rows = normalised_matrix(matrix).filter(F.col("conjunto").isNotNull())
    return (
        rows.groupBy("conjunto")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("critical")).alias("n_critical_rows"),
            F.array_sort(F.collect_set("flag")).alias("flags"),
        )
        .filter(F.col("n_rows") > 1)
        .select(
            "conjunto",
            "n_rows",
            "n_critical_rows",
            ((F.col("n_critical_rows") > 0) & (F.col("n_critical_rows") < F.col("n_rows"))).alias(
                "conflict"
            ),
            "flags",
        )
    )


def unmatched_sets(clean: DataFrame, matrix: DataFrame) -> DataFrame:
    """Sets named by occurrences but absent from the workbook, and critical
    sets without any occurrence."""
    listed = normalised_matrix(matrix).filter(F.col("conjunto").isNotNull()).select("conjunto")
    per_set = clean.groupBy("conjunto").agg(F.count(F.lit(1)).alias("n_occurrences"))
    not_listed = per_set.join(listed, "conjunto", "left_anti").select(
        "conjunto", F.lit("NOT_IN_MATRIX").alias("kind"), "n_occurrences"
    )
    idle = (
        critical_sets(matrix)
        .join(per_set, "conjunto", "left_anti")
        .select("conjunto", F.lit("NO_OCCURRENCES").alias("kind"), F.lit(0).cast("bigint").alias("n_occurrences"))
    )
    return not_listed.unionByName(idle)


def matrix_review(clean: DataFrame, matrix: DataFrame) -> DataFrame:
    """The workbook's flags against history: every set ranked by the customer
    minutes lost in its closed occurrences.

    With k critical sets, a set among the k hardest hit that isn't flagged is
    proposed for the workbook (ADD), and a flagged one outside of them for
    removal (DROP)."""
    critical = critical_sets(matrix)
    lost = F.coalesce(F.col("ci"), F.lit(0)) * whole_minutes(F.col("opened_at"), F.col("closed_at"))
    sets = (
        clean.groupBy("conjunto")
        .agg(F.sum(lost).alias("lost"))
        .join(critical.withColumn("flagged", F.lit(True)), "conjunto", "full")
        .select(
            "conjunto",
            F.coalesce("flagged", F.lit(False)).alias("is_critical"),
            F.coalesce("lost", F.lit(0)).cast("bigint").alias("customer_minutes"),
        )
    )
    inside = F.col("rank") <= critical.count()
    proposal = F.when(~F.col("is_critical") & inside, "ADD").when(F.col("is_critical") & ~inside, "DROP")
    return rank_descending(sets, "customer_minutes", "rank").select(
        "conjunto", "is_critical", "customer_minutes", F.col("rank").cast("int").alias("rank"), proposal.alias("proposal")
    )
