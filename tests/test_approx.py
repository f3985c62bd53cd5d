"""Approximate aggregates stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from gridwatch.operators import cleaning, indicators
from gridwatch.sources.tables import read_occurrences


def test_percentiles_within_rank_error(spark, data_dir):
    clean = cleaning.clean_occurrences(read_occurrences(spark, str(data_dir / "sf0.01" / "occurrences.parquet")))
    approx = indicators.approx_service_percentiles(clean).collect()
    closed = clean.filter(F.col("closed_at").isNotNull()).select(
        "regional", F.timestamp_diff("MINUTE", "opened_at", "closed_at").alias("m")
    ).toPandas()
    for row in approx:
        values = sorted(closed[closed["regional"].isna()]["m"] if row["regional"] is None else closed[closed["regional"] == row["regional"]]["m"])
        n = len(values)
        assert row["n_closed"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_daily_distinct_sets_within_ten_percent(spark, data_dir):
    path = str(data_dir / "sf0.01" / "occurrences.parquet")
    clean = cleaning.clean_occurrences(read_occurrences(spark, path))
    approx = {r["day"]: r["affected_sets"] for r in indicators.approx_daily_affected_sets(clean).collect()}
    exact = {r["day"]: r["n"] for r in clean.groupBy(F.to_date("opened_at").alias("day")).agg(F.count_distinct("conjunto").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.1 * exact[d] for d in exact)
