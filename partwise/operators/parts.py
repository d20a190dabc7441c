"""Part posts: typed part table, drawing-match features and training tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.functions.columns import (
    QUANTITY_EDGES, cube_root, exponential_label, interval_label, log_log_volume, log_volume,
    null_nan, price_bucket, truncated_long,
)
from partwise.operators.attributes import pivot_posts
from partwise.operators.prefix_join import prefix_matches
from partwise.operators.prefix_ranges import prefix_ranges, range_aggregates

PART_KEYS = ("name", "unit_price", "quantity", "coc", "material", "machining_process",
             "cad_name", "status", "type")

MATCH_COLUMNS = ["num_werk_results", "found_werk", "werk_names_list",
                 "first_material_category_level_1_set", "first_material_category_level_2_set",
                 "first_material_category_level_3_set", "is_material_category_levels_same"]
MEAN_COLUMNS = ["average_number_of_nominal_sizes", "average_tolerance", "average_tolerance_01",
                "average_tolerance_001", "average_tolerance_0001", "average_num_pages_per_result",
                "average_number_of_nominal_sizes_bucketed", "average_tolerance_01_bucketed",
                "average_tolerance_001_bucketed", "average_tolerance_0001_bucketed"]
VOLUME_COLUMNS = ["max_enclosing_cuboid_volume", "max_enclosing_cuboid_volume_bucketed",
                  "log_max_enclosing_cuboid_volume", "cube_root_max_enclosing_cuboid_volume",
                  "enclosing_cuboid_volumes_set_of_sets"]

#: Characters from which a name's lists are long, and the tasks that the parts of such a name are dealt to.
LONG_LIST, LIST_COPIES = 1 << 15, 64

TRAINING_COLUMNS = ["post_id", "name", "unit_price", "quantity", "price_bucket",
                    "quantity_bucket", "machining_process", "material", "num_werk_results",
                    "max_enclosing_cuboid_volume", "average_tolerance_01_bucketed",
                    "average_tolerance_001_bucketed", "average_tolerance_0001_bucketed",
                    "first_material_category_level_1_set"]


def part_table(posts: DataFrame, postmeta: DataFrame, more_keys: Sequence[str] = ()) -> DataFrame:
    """Typed part posts with price/quantity sentinels and their buckets.

    ``unit_price``: -1.0 when null, '' or unparsable.  ``quantity``: numeric
    text truncated toward zero, -1 when missing.  ``coc``: 'None' when null
    or ''.  ``price_bucket`` counts price edges <= the price.  Attributes
    named in ``more_keys`` are added as text.
    """
    more_keys = [k for k in more_keys if k not in PART_KEYS]
    wide = pivot_posts(posts, postmeta, "part", [*PART_KEYS, *more_keys])
    price = F.coalesce(null_nan(F.trim("unit_price").try_cast("double")), F.lit(-1.0))
    quantity = F.coalesce(truncated_long("quantity"), F.lit(-1).cast("bigint"))
    coc = F.when(F.col("coc").isNull() | (F.col("coc") == ""), F.lit("None")).otherwise(F.col("coc"))
    return wide.select(
        "post_id", "name", price.alias("unit_price"), quantity.alias("quantity"),
        coc.alias("coc"), "material", "machining_process", "cad_name", "status", "type", *more_keys,
    ).withColumns({
        "price_bucket": price_bucket("unit_price"),
        "quantity_bucket": interval_label("quantity", QUANTITY_EDGES),
    })


def name_features(part_names: DataFrame, summary: DataFrame, drawings: DataFrame | None = None) -> DataFrame:
    """Drawing-match features per distinct part name (names with at least one match), without the lists.

    The summaries of all drawings that start with a name are aggregated over the
    name's range in the sorted drawings, so a short name costs no more than a
    long one (see ``prefix_ranges``).  ``drawings`` may give the summary's names
    where they are cheaper to get (see ``drawings.drawing_names``).
    """
    drawn = (summary if drawings is None else drawings).select("name").distinct()
    places, ranges = prefix_ranges(part_names.select("name").distinct(), drawn)
    mats = F.struct(*[F.col(f"material_category_level_{k}_set").alias(f"l{k}") for k in (1, 2, 3)])
    means = dict(zip(MEAN_COLUMNS[:6], ("number_of_nominal_sizes", "average_tolerance", "tolerance_01", "tolerance_001",
                                        "tolerance_0001", "number_of_pages")))
    blocks = {"n": F.count("*"), "start": F.min("place"), "first": F.min_by(mats, F.col("place")),
              "least": F.min(mats), "most": F.max(mats),
              "volume": F.max(F.coalesce(F.array_max("enclosing_cuboid_volumes_set"), F.lit(0.0)))}
    merged = {"num_werk_results": F.sum("n"), "_first": F.min_by("first", "start"),
              "_same": (F.min("least") == F.max("most")).cast("int"), "_vmax": F.max("volume")}
    for name, column in means.items():
        blocks |= {f"{name}_sum": F.sum(F.col(column).cast("double")), f"{name}_n": F.count(column)}
        merged[name] = F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n"))
    found = range_aggregates(ranges, summary.join(places, "name"), places.count(), blocks, merged)
    return found.select(
        "name", "num_werk_results",
        *[F.col("_first")[f"l{k}"].alias(f"first_material_category_level_{k}_set") for k in (1, 2, 3)],
        "_same", *means, "_vmax")


def match_lists(part_names: DataFrame, drawings: DataFrame) -> DataFrame:
    """Per distinct part name with a match, the sorted names of the drawings it prefixes.

    Where ``drawings`` has ``enclosing_cuboid_volumes_set`` besides ``name``, also
    the distinct ones of these sets.  The lists hold an entry for each match, so
    only they are made from the pairs of part and drawing name.
    """
    names = part_names.select("name").distinct()
    named = drawings.withColumnRenamed("name", "name_drawing")
    pairs = prefix_matches(names, "name", named.select("name_drawing"), "name_drawing")
    listed = F.concat(F.lit("["), F.array_join(F.array_sort(F.collect_set("name_drawing")), ", "), F.lit("]"))
    lists = [listed.alias("werk_names_list")]
    if "enclosing_cuboid_volumes_set" in named.columns:
        pairs = pairs.join(named, "name_drawing")
        lists.append(F.array_sort(F.collect_set("enclosing_cuboid_volumes_set")).alias("enclosing_cuboid_volumes_set_of_sets"))
    return pairs.groupBy("name").agg(*lists)


def with_match_lists(parts: DataFrame, lists: DataFrame) -> DataFrame:
    """The part rows with the lists of ``match_lists``; null for names without a match.

    Very many parts may share a name whose lists are long.  Their rows are dealt to several tasks, each
    with a copy of these lists, and are not shuffled once they hold them.
    """
    lists = lists.checkpoint()
    columns = [c for c in lists.columns if c != "name"]
    size = sum((F.length(F.col(c).cast("string")) for c in columns), F.lit(0))
    long = lists.where(size > LONG_LIST).select("name", F.lit(LIST_COPIES).alias("copies"))
    dealt = parts.join(F.broadcast(long), "name", "left").withColumn(
        "copy", F.coalesce(F.pmod(F.xxhash64("post_id"), F.col("copies")), F.lit(0).cast("bigint"))).drop("copies")
    copied = lists.withColumn("copy", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.when(size > LONG_LIST, LIST_COPIES - 1).otherwise(0).cast("bigint"))))
    return dealt.join(copied, ["name", "copy"], "left").select(*parts.columns, *columns)


def part_names(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Distinct current names of part posts, read from the ``name`` attribute rows only.

    Equal to the distinct non-null ``name`` values of ``part_table``, but
    the ``meta_key = 'name'`` filter reaches the Parquet scan, so building
    the name-keyed features does not pivot every part attribute a second
    time.
    """
    typed = posts.where(F.col("post_type") == "part").select(F.col("ID").alias("post_id"))
    return (postmeta.where(F.col("meta_key") == "name").join(typed, "post_id", "left_semi")
            .groupBy("post_id").agg(F.max_by("meta_value", "meta_id").alias("name"))
            .where(F.col("name").isNotNull()).select("name").distinct())


def part_features(parts: DataFrame, summary: DataFrame, names: DataFrame | None = None,
                  drawings: DataFrame | None = None) -> DataFrame:
    """The part rows with every drawing-match feature but the lists (parts with no match get the defaults).

    ``names`` may give the distinct part names (see ``part_names``) and
    ``drawings`` the distinct drawing names; by default they are taken from
    ``parts`` and ``summary``.  The lists are a join away (``match_lists``).  No
    match: count 0, found 0, sets and means null, consistency 0 (null for a null or empty name),
    volume 0 with bucket '[0-1)' and log -999999.
    """
    feats = name_features(names if names is not None else parts.select("name"), summary, drawings)
    joined = parts.join(feats, "name", "left")
    found = F.col("num_werk_results").isNotNull()
    vmax = F.coalesce(F.col("_vmax"), F.lit(0.0))
    named = F.col("name").isNotNull() & (F.col("name") != "")
    return joined.select(
        *parts.columns,
        F.coalesce("num_werk_results", F.lit(0)).cast("bigint").alias("num_werk_results"),
        found.cast("int").alias("found_werk"),
        "first_material_category_level_1_set", "first_material_category_level_2_set",
        "first_material_category_level_3_set",
        F.when(named, F.coalesce("_same", F.lit(0))).cast("int")
        .alias("is_material_category_levels_same"),
        *MEAN_COLUMNS[:6],
        exponential_label("average_number_of_nominal_sizes", 10)
        .alias("average_number_of_nominal_sizes_bucketed"),
        *[exponential_label(f"average_tolerance_{b}", 10).alias(f"average_tolerance_{b}_bucketed")
          for b in ("01", "001", "0001")],
        vmax.alias("max_enclosing_cuboid_volume"),
        exponential_label(vmax, 25).alias("max_enclosing_cuboid_volume_bucketed"),
        log_volume(vmax).alias("log_max_enclosing_cuboid_volume"),
        cube_root(vmax).alias("cube_root_max_enclosing_cuboid_volume"),
        log_log_volume(vmax).alias("log_log_max_enclosing_cuboid_volume"),
    )


def price_training_table(enriched: DataFrame) -> DataFrame:
    """Parts usable for price training: a matched drawing, volume > 0 and unit_price > 0."""
    return enriched.where((F.col("found_werk") == 1) & (F.col("max_enclosing_cuboid_volume") > 0)
                          & (F.col("unit_price") > 0))


def prefix_pairs(parts: DataFrame, names: DataFrame, drawings: DataFrame) -> DataFrame:
    """Every (part post, drawing name) pair where the drawing name starts with the part name.

    ``names`` and ``drawings`` hold the distinct part and drawing names.
    """
    pairs = prefix_matches(names, "name", drawings.select(F.col("name").alias("drawing_name")), "drawing_name")
    return parts.select("post_id", "name").join(pairs, "name").select(
        "post_id", F.col("name").alias("part_name"), "drawing_name")


def covered_parts(parts: DataFrame, names: DataFrame, drawings: DataFrame) -> DataFrame:
    """Per part post, whether any drawing name starts with its name (``found_werk`` 1 or 0)."""
    found = prefix_matches(names, "name", drawings.select(F.col("name").alias("drawing_name")), "drawing_name") \
        .select("name").distinct().withColumn("found", F.lit(1))
    return parts.select("post_id", "name").join(found, "name", "left").select(
        "post_id", F.coalesce("found", F.lit(0)).alias("found_werk"))
