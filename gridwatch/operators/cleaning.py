"""Cleaning the raw warehouse extract.

The extract is dirty: set names vary in case and spacing, close times hold
junk text, rows repeat, and an id can stand on rows that disagree.  Cleaning
normalises the set name, parses the close time, counts verbatim repeats once
and keeps one row per occurrence id; every other row is quarantined with the
first reason that applies.

Plan shape: one projection, one exact-duplicate aggregation (map-side partial
aggregation collapses repeats before the shuffle) and one aggregation on
occurrence_id.  Neither groups whole rows of a hot key into one task: a
repeated id is collapsed by partial aggregation, and rows without an id never
reach the id aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.functions import close_text, instant_lit, parse_wall_time, set_name
from gridwatch.operators.feed import distinct_changes

# Reasons, in the order they are checked.
NO_ID = "NO_ID"
NO_SET = "NO_SET"
NO_OPEN_TIME = "NO_OPEN_TIME"
BAD_CLOSE_TIME = "BAD_CLOSE_TIME"
DUP_ID = "DUP_ID"

# Tasks that share the rows of one repeated id.
SALTS = 16

_ROW = [
    "occurrence_id",
    "conjunto",
    "regional",
    "abrangencia",
    "ci",
    "opened_at",
    "closed_at_text",
    "sla_minutes",
]


def _normalised(raw: DataFrame) -> DataFrame:
    return raw.select(
        "occurrence_id",
        set_name(F.col("conjunto")).alias("conjunto"),
        "regional",
        "abrangencia",
        "ci",
        "opened_at",
        close_text(F.col("closed_at")).alias("closed_at_text"),
        "sla_minutes",
    )


def _checked(rows: DataFrame) -> DataFrame:
    """Add each normalised row's parsed close time and the first failed check
    (null when the row is usable)."""
    closed = parse_wall_time(F.col("closed_at_text"))
    bad_close = F.col("closed_at_text").isNotNull() & (
        closed.isNull() | (closed < F.col("opened_at"))
    )
    reason = (
        F.when(F.col("occurrence_id").isNull(), NO_ID)
        .when(F.col("conjunto").isNull(), NO_SET)
        .when(F.col("opened_at").isNull(), NO_OPEN_TIME)
        .when(bad_close, BAD_CLOSE_TIME)
    )
    return rows.withColumn("closed_at", closed).withColumn("reason", reason)


def normalised_rows(raw: DataFrame) -> DataFrame:
    """Distinct normalised rows of the extract, each with its parsed close time
    and the first failed check (null when the row is usable)."""
    return _checked(_normalised(raw).distinct())


def differing_ids(raw: DataFrame) -> DataFrame:
    """Occurrence ids that stand on raw rows which differ.  Only the ids and a
    hash of their rows are shuffled."""
    # Hashing skips nulls, so each column says whether it is null as well.
    content = F.xxhash64(*[part for c in raw.columns for part in (F.col(c).isNull(), F.col(c))])
    return (
        raw.filter(F.col("occurrence_id").isNotNull())
        .select("occurrence_id", content.alias("content"))
        .groupBy("occurrence_id")
        .agg(F.min("content").alias("low"), F.max("content").alias("high"))
        .filter(F.col("low") != F.col("high"))
        .select("occurrence_id")
    )


def deciding_rows(
    raw: DataFrame, differing: DataFrame, critical: DataFrame, first: dt.datetime | str, last: dt.datetime | str
) -> DataFrame:
    """The normalised rows that decide which rows are rejected and which
    critical occurrences are open at some time from first to last.

    These are the rows that fail a check, those of the `differing_ids`, and
    those of critical sets that are open then.  All others are clean whatever
    the rest holds, so they are dropped before anything is shuffled."""
    rows = _checked(_normalised(raw))
    marked = rows.join(differing.withColumn("differs", F.lit(True)), "occurrence_id", "left").join(
        critical.withColumn("critical", F.lit(True)), "conjunto", "left"
    )
    open_then = (F.col("opened_at") <= instant_lit(last)) & (F.col("closed_at").isNull() | (F.col("closed_at") > instant_lit(first)))
    needed = F.col("reason").isNotNull() | F.col("differs").isNotNull() | (F.col("critical").isNotNull() & open_then)
    return marked.filter(needed).select(*rows.columns).distinct()


def _id_counts(rows: DataFrame) -> DataFrame:
    """Per usable occurrence id: how many distinct usable rows carry it, and
    one of them (the only one when the count is 1)."""
    usable = rows.filter(F.col("reason").isNull())
    return usable.groupBy("occurrence_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(
            F.struct(
                "conjunto",
                "regional",
                "abrangencia",
                "ci",
                "opened_at",
                "closed_at",
                "sla_minutes",
            )
        ).alias("row"),
    )


def clean_occurrences(raw: DataFrame) -> DataFrame:
    """One usable row per occurrence, with closed_at parsed to a timestamp."""
    return clean_from_rows(normalised_rows(raw))


def clean_from_rows(rows: DataFrame) -> DataFrame:
    """clean_occurrences over the output of normalised_rows or deciding_rows."""
    counted = _id_counts(rows)
    return counted.filter(F.col("n_rows") == 1).select(
        "occurrence_id",
        "row.conjunto",
        "row.regional",
        "row.abrangencia",
        "row.ci",
        "row.opened_at",
        "row.closed_at",
        "row.sla_minutes",
    )


def rejected_occurrences(raw: DataFrame) -> DataFrame:
    """The distinct normalised rows that cleaning drops, each with its reason."""
    return rejected_from_rows(normalised_rows(raw))


def rejected_from_rows(rows: DataFrame) -> DataFrame:
    """rejected_occurrences over the output of normalised_rows or deciding_rows.

    One id can stand on a large share of the rows, so rows are joined with the
    repeated ids by (id, salt): the id's rows go to SALTS tasks."""
    failed = rows.filter(F.col("reason").isNotNull()).select(*_ROW, "reason")
    usable = rows.filter(F.col("reason").isNull())
    repeated_ids = (
        usable.groupBy("occurrence_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select("occurrence_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    duplicates = (
        usable.withColumn("salt", F.pmod(F.hash(*_ROW), F.lit(SALTS)))
        .join(repeated_ids, ["occurrence_id", "salt"], "left_semi")
        .select(*_ROW, F.lit(DUP_ID).alias("reason"))
    )
    return failed.unionByName(duplicates)


def recover_rejected(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Rejected rows repaired from the change feed, in the columns of the clean
    rows, with the sorted names of the replaced columns in `repaired`.

    A row can be repaired when its id stands on no other row and the feed has
    exactly one opening and at most one closing for it.  A missing set takes
    the only name on its changes, a missing opening time that of the opening,
    and a close time that can't be read or lies before the opening that of the
    closing, or null without one.  Rows that still fail a check are left out."""
    rows = normalised_rows(raw).filter(F.col("occurrence_id").isNotNull())
    columns = [c for c in rows.columns if c != "occurrence_id"]
    alone = (
        rows.groupBy("occurrence_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(F.struct(*columns)).alias("row"))
        .filter((F.col("n_rows") == 1) & F.col("row.reason").isNotNull())
        .select("occurrence_id", "row.*")
    )
    opening, closing = F.col("sign") == 1, F.col("sign") == -1
    known = (
        distinct_changes(changes)
        .groupBy("occurrence_id")
        .agg(
            F.count_if(opening).alias("n_open"),
            F.count_if(closing).alias("n_close"),
            F.max(F.when(opening, F.col("event_ts"))).alias("opened"),
            F.max(F.when(closing, F.col("event_ts"))).alias("closed"),
            F.min("conjunto").alias("name"),
            F.max("conjunto").alias("last_name"),
        )
        .filter((F.col("n_open") == 1) & (F.col("n_close") <= 1))
    )
    only_name = F.when(F.col("name") == F.col("last_name"), F.col("name"))
    both = alone.join(known, "occurrence_id").withColumn("start", F.coalesce("opened_at", "opened"))
    bad_close = F.col("closed_at_text").isNotNull() & (F.col("closed_at").isNull() | (F.col("closed_at") < F.col("start")))
    replaced = F.array(
        F.when(bad_close, F.lit("closed_at")),
        F.when(F.col("conjunto").isNull(), F.lit("conjunto")),
        F.when(F.col("opened_at").isNull(), F.lit("opened_at")),
    )
    repaired = both.select(
        "occurrence_id",
        F.coalesce("conjunto", only_name).alias("conjunto"),
        "regional",
        "abrangencia",
        "ci",
        F.col("start").alias("opened_at"),
        F.when(bad_close, F.col("closed")).otherwise(F.col("closed_at")).alias("closed_at"),
        "sla_minutes",
        F.array_compact(replaced).alias("repaired"),
    )
    return repaired.filter(
        F.col("conjunto").isNotNull()
        & F.col("opened_at").isNotNull()
        & (F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("opened_at")))
    )
