"""Detect duplicate indicators that publish the same series under different names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
)

from annuary.analytics.series import drop_null_values
from annuary.model import SERIES_KEY
from annuary.operators.components import connected_components
from annuary.operators.joins import join_salted
from annuary.storage.scratch import ScratchSpace


def group_duplicate_indicators(facts: DataFrame, min_values: int = 5) -> DataFrame:
    """Return each indicator with the name and size of its duplicate group.

    Two indicators are linked if some country has an identical, non-constant series of at least
    ``min_values`` values under both. Groups are the connected components, each named after its
    lexicographically smallest indicator. Identical series are matched by SHA-256 hash and linked
    only to the smallest indicator with that hash, so ``n`` copies need ``n - 1`` edges.
    """
    # Adding zero normalises -0.0 to 0.0; the two are equal but cast to different strings.
    points = sort_array(
        collect_list(struct("year", (col("value") + 0.0).alias("value")))
    )
    fingerprint = unhex(sha2(concat(points.cast("string"), col("country")), 256))
    is_eligible = (count("*") >= min_values) & (F.min("value") < F.max("value"))
    with ScratchSpace(facts.sparkSession) as scratch:
        fingerprints = scratch.save(
            drop_null_values(facts)
            .groupBy(SERIES_KEY)
            .agg(fingerprint.alias("fingerprint"), is_eligible.alias("telling"))
            .filter("telling")
            .select("fingerprint", "indicator")
        )
        canonical_names = (
            fingerprints.groupBy("fingerprint")
            .agg(F.min("indicator").alias("original"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        edges = join_salted(
            fingerprints, canonical_names, ["fingerprint"], spread_by="indicator"
        )
        components = connected_components(edges.select("indicator", "original"))

    group_sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    group_members = join_salted(
        components, group_sizes, ["root"], spread_by="node"
    ).unionByName(group_sizes.withColumn("node", col("root")))
    return (
        facts.select("indicator")
        .distinct()
        .join(group_members.withColumnRenamed("node", "indicator"), "indicator", "left")
        .select(
            "indicator",
            coalesce("root", "indicator").alias("group_name"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
