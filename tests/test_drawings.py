"""Drawing files that are misshapen or misplaced: each costs its own content only.

All files are made up for the test.
"""

from __future__ import annotations

import json

import pytest

from partwise.operators import drawings
from partwise.streaming import incremental

CANVAS = "a.pdf-Results/Page1/Sheet1/Canvas1"


def measure(size):
    return {"label": {"size": {"nominal_size": size}, "size_tolerance": {"deviation_lower": -0.1, "deviation_upper": "0.1"}}}


FILES = {
    "a.pdf-Results/Page1/TitleBlock.json": '{"x": 1, "x": 2, "material": {"material_category": ["steel"]}}',
    f"{CANVAS}/External_Dimensions.json": '{"enclosing_cuboid": {"depth": 2, "height": "3", "width": 4}}',
    f"{CANVAS}/Sectional1/Measure.json": json.dumps([measure(1.5), 7, None, {"label": "no size"}, measure("2.5")]),
    f"{CANVAS}/Sectional2/Measure.json": json.dumps([measure(9)]) + " and more",
    f"{CANVAS}/Sectional3/Measure.json": json.dumps([measure(9)]) + ", [1]",
    f"{CANVAS}/Sectional4/Measure.json": json.dumps(measure(9)),
    f"{CANVAS}/notes/Measure.json": json.dumps([measure(9)]),
    "a.pdf-Results/Page1/notes/Canvas1/External_Dimensions.json": "{}",
    "a.pdf-Results/notes/readme.json": "{}",
    "b.pdf-Results/notes/TitleBlock.json": "{}",
}


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(list(FILES.items()), "path string, body string")


def check(rows):
    by_kind = {kind: [r for r in rows if r.row_kind == kind] for kind in ("page", "canvas", "measure")}
    assert [(r.name, r.Page, r.material_category_level_1) for r in by_kind["page"]] == [("a", "Page1", "steel")]
    assert [(r.Canvas, r.enclosing_cuboid_volume) for r in by_kind["canvas"]] == [("Canvas1", 24.0)]
    sizes = {(r.Sectional, r.Item): r.nominal_size for r in by_kind["measure"]}
    assert sizes == {("Sectional1", i): size for i, size in enumerate([1.5, None, None, None, 2.5])}
    assert all(r.enclosing_cuboid_volume == 24.0 for r in by_kind["measure"])


def test_misshapen_files_cost_only_themselves(files):
    check(drawings.flatten_drawings(files).collect())


def test_streamed_files_give_the_same_rows(spark, files, tmp_path):
    files.write.parquet(f"{tmp_path}/source/first")
    incremental.drawing_ingest_stream(spark, f"{tmp_path}/source/*", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    check(incremental.flat_drawing_table(spark, f"{tmp_path}/table").collect())


def test_quarantine_names_what_is_no_json(files):
    reasons = {r.path.removeprefix(CANVAS + "/"): r.reason for r in drawings.quarantine_files(files).collect()}
    assert reasons == {"Sectional2/Measure.json": "unparsable", "Sectional3/Measure.json": "unparsable",
                       "Sectional4/Measure.json": "wrong_shape"}


def test_names_come_from_paths_alone(files):
    assert [r.name for r in drawings.drawing_names(files.select("path")).collect()] == ["a"]


def test_files_are_scanned_once(spark, files, tmp_path):
    files.write.parquet(f"{tmp_path}/files")
    flat = drawings.flatten_drawings(spark.read.parquet(f"{tmp_path}/files"))
    flat.collect()
    plan = flat._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1
