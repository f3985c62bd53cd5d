"""Rendering alerts as Markdown messages.

One alert per delta row.  The header carries the trend, the set, its open
count with the signed change, and its impact; one line follows per
(regional, scope) breakdown row of the set.  Breakdown lines are gathered per
set with collect_list; a set's list is bounded by its distinct
(regional, scope) pairs, not by its number of occurrences, because the
breakdown is already aggregated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch import schemas
from gridwatch.functions import as_instant, markdown_escape, run_id_of

PANORAMA_KIND = "PANORAMA"
CONTINGENCY_KIND = "CONTINGENCY"
DIGEST_KIND = "DIGEST"

# Emoji that leads each alert, by trend.
TREND_EMOJI = {
    "NEW": "🆕",
    "UP": "🔺",
    "DOWN": "🔻",
    "SAME": "➖",
    "CLEARED": "✅",
}
CONTINGENCY_EMOJI = "🚨"
DIGEST_EMOJI = "📋"


def alert_id(run_id, kind, conjunto):
    """Lowercase hex SHA-256 of run_id|kind|conjunto; a null conjunto and its
    separator are left out."""
    return F.sha2(F.concat_ws("|", run_id, kind, conjunto), 256)


def _emoji(trend):
    expr = F.lit(None).cast("string")
    for name, emoji in TREND_EMOJI.items():
        expr = F.when(trend == name, emoji).otherwise(expr)
    return expr


def _shown(col):
    return markdown_escape(F.coalesce(col, F.lit("?")))


def _breakdown_line():
    return F.format_string(
        "- %s / %s: %d open, CI %d",
        _shown(F.col("regional")),
        _shown(F.col("abrangencia")),
        F.col("n_open"),
        F.col("ci_total"),
    )


def _breakdown_lines():
    """Aggregate: the breakdown lines of a group, in order of regional and scope."""
    line = F.struct(
        F.coalesce(F.col("regional"), F.lit("?")).alias("r"),
        F.coalesce(F.col("abrangencia"), F.lit("?")).alias("a"),
        _breakdown_line().alias("text"),
    )
    return F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x["text"]), "\n")


def format_alerts(
    delta: DataFrame,
    breakdown: DataFrame,
    run_id: str | None = None,
    as_of: dt.datetime | str | None = None,
    only_changed: bool = False,
) -> DataFrame:
    """Alerts for a delta and the breakdown of the same instant.

    With neither run_id nor as_of, both frames must carry a run_id column and
    alerts are rendered for many runs at once."""
    per_run = run_id is None and as_of is None
    if run_id is None and not per_run:
        run_id = run_id_of(as_of)
    if only_changed:
        delta = delta.filter(F.col("trend") != "SAME")
    keys = ["run_id", "conjunto"] if per_run else ["conjunto"]
    lines = breakdown.groupBy(*keys).agg(_breakdown_lines().alias("lines"))
    header = F.format_string(
        "%s *%s* %s: %d open (%+d), CI %d",
        _emoji(F.col("trend")),
        F.col("trend"),
        markdown_escape(F.col("conjunto")),
        F.col("n_open"),
        F.col("delta"),
        F.col("ci_total"),
    )
    message = F.when(F.col("lines").isNull(), header).otherwise(F.concat(header, F.lit("\n"), F.col("lines")))
    kind = F.lit(PANORAMA_KIND)
    rid = F.col("run_id") if per_run else F.lit(run_id)
    return delta.join(lines, keys, "left").select(
        alert_id(rid, kind, F.col("conjunto")).alias("alert_id"),
        rid.alias("run_id"),
        kind.alias("kind"),
        "conjunto",
        message.alias("message"),
    )


def format_digests(runs: DataFrame, deltas: DataFrame, breakdowns: DataFrame, alerts: DataFrame) -> DataFrame:
    """One message per run that sums up all of its alerts.

    The first line holds the totals, then comes one line per trend with its
    sets, then the breakdown by regional and scope over all sets.  A run whose
    source was unavailable repeats its contingency alert.  All frames carry
    run_id."""
    figures = "%d open (%+d), CI %d"
    sets = F.array_join(F.transform(F.array_sort(F.collect_list("conjunto")), markdown_escape), ", ")
    per_trend = deltas.groupBy("run_id", "trend").agg(
        *[F.sum(c).alias(c) for c in ("n_open", "delta", "ci_total")], F.count(F.lit(1)).alias("n"), sets.alias("sets")
    )
    order = F.array_position(F.array(*[F.lit(t) for t in TREND_EMOJI]), F.col("trend"))
    line = F.format_string(f"%s *%s* {figures}: %s", _emoji(F.col("trend")), "trend", "n_open", "delta", "ci_total", "sets")
    trends = per_trend.groupBy("run_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "n_open", "delta", "ci_total")],
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(order.alias("at"), line.alias("text")))), lambda x: x["text"]), "\n"
        ).alias("trend_lines"),
    )
    lines = (
        breakdowns.groupBy("run_id", "regional", "abrangencia")
        .agg(F.sum("n_open").alias("n_open"), F.sum("ci_total").alias("ci_total"))
        .groupBy("run_id")
        .agg(_breakdown_lines().alias("lines"))
    )
    failed = alerts.filter(F.col("kind") == CONTINGENCY_KIND).select("run_id", F.col("message").alias("contingency"))
    totals = [F.coalesce(F.col(c), F.lit(0)) for c in ("n", "n_open", "delta", "ci_total")]
    header = F.format_string(
        f"{DIGEST_EMOJI} *{DIGEST_KIND}* %s: %d alerts, {figures}", F.date_format("as_of", "yyyy-MM-dd HH:mm:ss"), *totals
    )
    kind = F.lit(DIGEST_KIND)
    return (
        runs.select("run_id", "as_of")
        .join(trends, "run_id", "left")
        .join(lines, "run_id", "left")
        .join(failed, "run_id", "left")
        .select(
            alert_id(F.col("run_id"), kind, F.lit(None).cast("string")).alias("alert_id"),
            "run_id",
            kind.alias("kind"),
            F.lit(None).cast("string").alias("conjunto"),
            F.coalesce("contingency", F.concat_ws("\n", header, "trend_lines", "lines")).alias("message"),
        )
    )


def contingency_message(as_of: dt.datetime | str) -> str:
    when = as_instant(as_of).strftime("%Y-%m-%d %H:%M:%S")
    return f"{CONTINGENCY_EMOJI} *{CONTINGENCY_KIND}* source unavailable at {when}"


def contingency_alert(spark: SparkSession, as_of: dt.datetime | str, run_id: str | None = None) -> DataFrame:
    """The single alert that reports an unreadable source."""
    run_id = run_id or run_id_of(as_of)
    row = spark.createDataFrame(
        [(run_id, CONTINGENCY_KIND, None, contingency_message(as_of))],
        "run_id string, kind string, conjunto string, message string",
    )
    return row.select(
        alert_id(F.col("run_id"), F.col("kind"), F.col("conjunto")).alias("alert_id"),
        "run_id",
        "kind",
        "conjunto",
        "message",
    ).select(*[f.name for f in schemas.ALERTS.fields])
