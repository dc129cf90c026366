"""Entity resolution for brands whose name or id has changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from shelfpulse.functions.nulls import all_not_null
from shelfpulse.functions.numbers import total_qty
from shelfpulse.functions.text import normalize_text
from shelfpulse.operators.components import connected_components
from shelfpulse.operators.joins import lookup_join
from shelfpulse.sinks.scratch import materialize


def group_brand_ids(sales: DataFrame) -> DataFrame:
    """Group brand ids that share a name, directly or transitively, and total each group.

    Name matching ignores case and surrounding spaces; empty names never match. Each id is linked
    only to the smallest id with the same name, avoiding a pairwise explosion for common names.
    """
    name_variants = materialize(
        sales.filter(all_not_null("brand_id"))
        .groupBy("brand_id", "brand")
        .agg(total_qty())
        .select("brand_id", normalize_text("brand").alias("name"), "qty")
    )
    named_brands = name_variants.filter(all_not_null("name"))
    min_ids = named_brands.groupBy("name").agg(F.min("brand_id").alias("first_id"))
    edges = lookup_join(named_brands, materialize(min_ids), ["name"])
    components = connected_components(edges, "brand_id", "first_id").toDF(
        "brand_id", "group_id"
    )
    members = materialize(
        name_variants.groupBy("brand_id")
        .agg(total_qty())
        .join(components, "brand_id", "left")
        .withColumn("group_id", coalesce("group_id", "brand_id"))
    )
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("qty").alias("group_qty")
    )
    members_with_totals = lookup_join(members, materialize(group_totals), ["group_id"])
    return members_with_totals.select("brand_id", *group_totals.columns)
