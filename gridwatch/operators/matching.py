"""Finding the workbook key that a misspelt set name was meant to be.

The nearest key by edit distance is found without comparing every name with
every key.  A name is taken apart into its letter pairs, with a mark before
and after it.  One edit changes at most two of them, so a key within distance
d has one of the name's 2d + 1 rarest pairs among its own 2d + 1 rarest.

1. The keys that share one of the name's rarest pairs give a first distance.
2. The keys within that distance are looked up by the rarest pairs.
3. A name so short or odd that no pair has to survive is compared with the
   keys of every length that can be as near.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.operators.criticality import normalised_matrix

_MARK = "\u0001"

# Known letter pairs of a name that look for a first key.
_FIRST = 4


def _pairs(names: DataFrame, name: str) -> DataFrame:
    """(name, letters, n_pairs, pair): the distinct letter pairs of each name."""
    marked = names.select(F.col(name), F.length(name).alias("letters"), F.concat(F.lit(_MARK), name, F.lit(_MARK)).alias("marked"))
    each = F.transform(F.sequence(F.lit(1), F.col("letters") + 1), lambda i: F.substring("marked", i, F.lit(2)))
    found = marked.withColumn("pairs", F.array_distinct(each))
    return found.select(name, "letters", F.size("pairs").alias("n_pairs"), F.explode("pairs").alias("pair"))


def _ordered(pairs: DataFrame, uses: DataFrame, name: str) -> DataFrame:
    """Number each name's pairs from the one that fewest keys have."""
    known = pairs.join(uses, "pair", "left").withColumn("n_keys", F.coalesce("n_keys", F.lit(0)))
    return known.withColumn("place", F.row_number().over(Window.partitionBy(name).orderBy("n_keys", "pair")))


def nearest_keys(clean: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per set that has clean occurrences but no workbook row, the keys nearest
    to it in edit distance; equally near ones have a row each."""
    keys = (
        normalised_matrix(matrix)
        .where(F.col("conjunto").isNotNull())
        .groupBy(F.col("conjunto").alias("suggestion"))
        .agg(F.bool_or("critical").alias("suggestion_critical"))
    )
    names = clean.groupBy("conjunto").agg(F.count(F.lit(1)).alias("n_occurrences"))
    names = names.join(keys, F.col("conjunto") == F.col("suggestion"), "left_anti")

    key_pairs = _pairs(keys, "suggestion")
    uses = key_pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n_keys"))
    of_keys = _ordered(key_pairs, uses, "suggestion").select("suggestion", F.col("letters").alias("key_letters"), "pair", F.col("place").alias("key_place"))
    of_names = _ordered(_pairs(names, "conjunto"), uses, "conjunto")

    known = of_names.where("n_keys > 0").withColumn("known", F.row_number().over(Window.partitionBy("conjunto").orderBy("place")))
    first = (
        known.where(F.col("known") <= _FIRST)
        .join(of_keys, "pair")
        .groupBy("conjunto")
        .agg(F.min(F.levenshtein("conjunto", "suggestion")).alias("within"))
    )
    # The shortest key is no further away than the longer of both names.
    shortest = keys.agg(F.min(F.length("suggestion"))).first()[0] or 0
    limits = names.join(first, "conjunto", "left").select(
        "conjunto", F.coalesce("within", F.greatest(F.length("conjunto"), F.lit(shortest))).alias("within")
    )
    bounded = of_names.join(limits, "conjunto")
    reach = 2 * F.col("within")
    by_pair = (
        bounded.where((F.col("n_pairs") > reach) & (F.col("place") <= reach + 1))
        .join(of_keys, "pair")
        .where((F.col("key_place") <= reach + 1) & (F.abs(F.col("letters") - F.col("key_letters")) <= F.col("within")))
        .select("conjunto", "within", "suggestion")
        .distinct()
    )
    by_length = (
        bounded.where((F.col("n_pairs") <= reach) & (F.col("place") == 1))
        .select("conjunto", "within", F.explode(F.sequence(F.col("letters") - F.col("within"), F.col("letters") + F.col("within"))).alias("key_letters"))
        .join(keys.select("suggestion", F.length("suggestion").alias("key_letters")), "key_letters")
        .select("conjunto", "within", "suggestion")
    )
    near = by_pair.union(by_length).withColumn("distance", F.levenshtein("conjunto", "suggestion").cast("bigint"))
    best = near.withColumn("rank", F.rank().over(Window.partitionBy("conjunto").orderBy("distance"))).where("rank = 1")
    return (
        best.join(keys, "suggestion")
        .join(names, "conjunto")
        .select("conjunto", "suggestion", "distance", "suggestion_critical", "n_occurrences")
    )
