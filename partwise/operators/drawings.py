"""Drawing extraction files: flattening, per-drawing summary, quarantine and hidden-path report.

The extraction tree holds, below each ``<name>.pdf-Results`` directory,
``Page*/TitleBlock.json``, ``Page*/Sheet*/Canvas*/External_Dimensions.json``
and ``Page*/Sheet*/Canvas*/Sectional*/Measure.json``.  The input here is a
DataFrame of ``(path, body)`` rows, one per file, however it was listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partwise.functions.columns import null_nan, render_set, tolerance_bands
from partwise.sources.tables import spread

TITLE_BLOCK = "TitleBlock.json"
DIMENSIONS = "External_Dimensions.json"
MEASURES = "Measure.json"

# Only the fields the features use are declared.  Numbers are read as text
# so that quoted numbers ("10.5") and plain numbers parse alike.
TITLE_SCHEMA = "struct<material: struct<material_category: array<string>>>"
DIMENSION_SCHEMA = "struct<enclosing_cuboid: struct<depth: string, height: string, width: string>>"
MEASURE_SCHEMA = ("struct<label: struct<size: struct<nominal_size: string>, "
                  "size_tolerance: struct<deviation_lower: string, deviation_upper: string>>>")
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

FLAT_COLUMNS = [
    ("row_kind", "string"), ("name", "string"), ("result_dir_full_path", "string"),
    ("Page", "string"), ("Sheet", "string"), ("Canvas", "string"), ("Sectional", "string"),
    ("Item", "int"), ("material_category_level_1", "string"),
    ("material_category_level_2", "string"), ("material_category_level_3", "string"),
    ("enclosing_cuboid_volume", "double"), ("nominal_size", "double"),
    ("size_tolerance_deviation_lower", "double"), ("size_tolerance_deviation_upper", "double"),
    ("tolerance", "double"),
]
#: How the directories below a result directory start, from the top down.
LEVELS = ("Page", "Sheet", "Canvas", "Sectional")

_RESULT_DIR = r"^((?:[^/]*/)*?[^/]*Results)/(.*)$"


def _number(c):
    return null_nan(F.trim(c).try_cast("double"))


def parse_paths(files: DataFrame) -> DataFrame:
    """Split each file path into result directory, drawing name and Page/Sheet/Canvas/Sectional.

    The result directory is the first path component ending in ``Results``;
    the drawing name is that component up to ``.pdf-Results``, or all of it.
    Files outside any result directory are left out.  A directory that does
    not start as its level's name does is null, and so are those below it.
    """
    rdir = F.regexp_extract("path", _RESULT_DIR, 1)
    rest = F.split(F.regexp_extract("path", _RESULT_DIR, 2), "/")
    component = F.regexp_extract(rdir, r"([^/]*)$", 1)
    stem = F.regexp_extract(component, r"^(.*?)\.pdf-Results", 1)
    depth = F.size(rest) - 1
    dirs, named = [], F.lit(True)
    for i, level in enumerate(LEVELS):
        named = named & (depth > i) & F.get(rest, i).startswith(level)
        dirs.append(F.when(named, F.get(rest, i)).alias(level))
    return files.select(
        "*",
        F.when(rdir != "", rdir).alias("result_dir_full_path"),
        F.when(component.contains(".pdf-Results"), stem).otherwise(component).alias("name"),
        *dirs,
        F.element_at(rest, -1).alias("file_name"),
        depth.alias("depth"),
    ).where(F.col("result_dir_full_path").isNotNull())


def drawing_names(files: DataFrame) -> DataFrame:
    """Distinct names of the drawings with at least one page, from the paths alone."""
    return parse_paths(files.select("path")).where(F.col("Page").isNotNull()).select("name").distinct()


def _file_kind():
    f, d = F.col("file_name"), F.col("depth")
    return (F.when((f == TITLE_BLOCK) & (d == 1), "title")
            .when((f == DIMENSIONS) & (d == 3) & F.col("Canvas").isNotNull(), "dims")
            .when((f == MEASURES) & (d == 4) & F.col("Sectional").isNotNull(), "measure"))


def _is_json():
    """The body is one JSON value and nothing else.

    Parsing stops at the end of the first value, so the body is read as the
    first of two list items: text after it then breaks the list or adds items.
    """
    items = F.from_json(F.concat(F.lit("["), "body", F.lit('\n, "end"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(items) == 2) & (F.element_at(items, -1) == "end"), F.lit(False))


def _has_shape(is_list):
    """The body starts as a list where ``is_list``, else as an object."""
    return F.when(is_list, F.col("body").rlike(r"^\s*\[")).otherwise(F.col("body").rlike(r"^\s*\{"))


def flatten_drawings(files: DataFrame) -> DataFrame:
    """One row per Page directory, per Canvas directory and per measure element.

    Children inherit the page's title-block materials and measures their
    canvas's enclosing-cuboid volume.  The files are first reduced by one
    partial aggregate per canvas (page-level files form their own group),
    combined map-side, so however many files a page or canvas holds, no task
    buffers them.  Page materials are spread over those canvas rows with a
    window, which holds one row per canvas, not per file.  Page and canvas
    rows come from that table; the measure files are joined to it on the
    canvas, and adaptive execution splits a skewed join partition.
    """
    parsed = parse_paths(spread(files.select("path", "body"), "path")).withColumn("kind", _file_kind())
    valid = _is_json() & _has_shape(F.col("kind") == "measure")

    def content(kind, schema):
        return F.when((F.col("kind") == kind) & valid, F.from_json("body", schema))

    cats = content("title", TITLE_SCHEMA)["material"]["material_category"]
    dims = content("dims", DIMENSION_SCHEMA)["enclosing_cuboid"]
    volume = _number(dims["depth"]) * _number(dims["height"]) * _number(dims["width"])
    # Each measure is parsed by itself, so that a misshapen one costs no other.
    measures = F.transform(content("measure", "array<string>"), lambda m: F.from_json(m, MEASURE_SCHEMA))
    slim = parsed.select(
        "result_dir_full_path", "name", "Page", "Sheet", "Canvas", "Sectional",
        *[F.try_element_at(cats, F.lit(i + 1)).alias(f"m{i + 1}") for i in range(3)],
        volume.alias("volume"), measures.alias("measures"),
    ).where(F.col("Page").isNotNull())

    page_key = ["result_dir_full_path", "name", "Page"]
    canvas_key = page_key + ["Sheet", "Canvas"]
    groups = slim.groupBy(*canvas_key).agg(
        *[F.max(f"m{i}").alias(f"m{i}") for i in (1, 2, 3)], F.max("volume").alias("canvas_volume"))
    page_w = Window.partitionBy(*page_key)
    info = groups.select(
        *canvas_key, "canvas_volume",
        *[F.max(f"m{i}").over(page_w).alias(f"page_m{i}") for i in (1, 2, 3)],
        F.row_number().over(page_w.orderBy("Sheet", "Canvas")).alias("page_rank"))

    def row(kind, sheet, canvas, sectional, item, vol, measure=None):
        size = measure["label"]["size"] if measure is not None else None
        tol = measure["label"]["size_tolerance"] if measure is not None else None
        lower = _number(tol["deviation_lower"]) if tol is not None else F.lit(None)
        upper = _number(tol["deviation_upper"]) if tol is not None else F.lit(None)
        return F.struct(
            F.lit(kind).alias("row_kind"), F.col("name"), F.col("result_dir_full_path"),
            F.col("Page"), sheet.cast("string").alias("Sheet"),
            canvas.cast("string").alias("Canvas"), sectional.cast("string").alias("Sectional"),
            item.cast("int").alias("Item"),
            F.col("page_m1").alias("material_category_level_1"),
            F.col("page_m2").alias("material_category_level_2"),
            F.col("page_m3").alias("material_category_level_3"),
            vol.cast("double").alias("enclosing_cuboid_volume"),
            (_number(size["nominal_size"]) if size is not None else F.lit(None))
            .cast("double").alias("nominal_size"),
            lower.cast("double").alias("size_tolerance_deviation_lower"),
            upper.cast("double").alias("size_tolerance_deviation_upper"),
            (upper - lower).cast("double").alias("tolerance"),
        )

    none = F.lit(None)
    page_row = F.when(F.col("page_rank") == 1, F.array(row("page", none, none, none, none, none)))
    canvas_row = F.when(F.col("Canvas").isNotNull(), F.array(
        row("canvas", F.col("Sheet"), F.col("Canvas"), none, none, F.col("canvas_volume"))))
    head_rows = info.select(F.inline(F.concat(F.coalesce(page_row, F.array()),
                                              F.coalesce(canvas_row, F.array()))))
    # No filter here: other files have null measures and yield no rows.  The keys are compared as one
    # struct, which is never null: no filter then reaches the files from the join either, and all
    # branches share one scan and shuffle of them.
    key = F.struct(*canvas_key).alias("canvas_key")
    measure_files = slim.select(key, "Sectional", "measures")
    measure_rows = measure_files.join(info.withColumn("canvas_key", key), "canvas_key").select(
        F.inline(F.transform(F.col("measures"), lambda m, i: row(
            "measure", F.col("Sheet"), F.col("Canvas"), measure_files["Sectional"], i,
            F.col("canvas_volume"), m))))
    return head_rows.unionByName(measure_rows)


def summarize_drawings(flat: DataFrame) -> DataFrame:
    """One row per drawing name over the flat rows (same-named directories merge).

    Every aggregate is partial-aggregation friendly (counts, sums, sets), so
    a name holding a large share of the rows is combined map-side first.
    """
    bands = tolerance_bands("tolerance")
    return flat.groupBy("name").agg(
        F.count("*").alias("number_of_rows"),
        F.size(F.collect_set("Page")).cast("bigint").alias("number_of_pages"),
        F.count("nominal_size").alias("number_of_nominal_sizes"),
        F.avg(null_nan("tolerance")).alias("average_tolerance"),
        F.count_if(bands["01"]).alias("tolerance_01"),
        F.count_if(bands["001"]).alias("tolerance_001"),
        F.count_if(bands["0001"]).alias("tolerance_0001"),
        *[render_set(F.collect_set(f"material_category_level_{k}"))
          .alias(f"material_category_level_{k}_set") for k in (1, 2, 3)],
        F.array_sort(F.collect_set(null_nan("enclosing_cuboid_volume")))
        .alias("enclosing_cuboid_volumes_set"),
    )


def quarantine_files(files: DataFrame) -> DataFrame:
    """Drawing JSON files that do not parse ('unparsable') or have the wrong top-level shape."""
    name = F.element_at(F.split("path", "/"), -1)
    kinds = files.select("path", "body", name.alias("file_name")).where(
        F.col("file_name").isin(TITLE_BLOCK, DIMENSIONS, MEASURES))
    reason = F.when(~_is_json(), "unparsable").when(~_has_shape(F.col("file_name") == MEASURES), "wrong_shape")
    return kinds.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def hidden_drawings(files: DataFrame) -> DataFrame:
    """Result directories below (or named by) a component starting with '_'.

    Hadoop-style file listing treats such paths as hidden and skips them,
    so these drawings are reported rather than silently lost.
    """
    parsed = parse_paths(files.select("path"))
    return (parsed.where(F.col("result_dir_full_path").rlike(r"(^|/)_"))
            .groupBy("result_dir_full_path", "name")
            .agg(F.count("*").alias("file_count")))
