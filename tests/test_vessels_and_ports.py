"""Vessel cells and anchorage texts with written-out results."""

from pyspark.sql import functions as F

from tidewater.functions.text import WHITE_SPACE, strip, strip_cells
from tidewater.functions.vessels import add_vessel, parse_vessel
from tidewater.operators.ports import match_ports

# Vessel cells made up for the test.
CELLS = {
    "SEA STAR (9000001) - Tanker, In Service/Commission, 1,234.5 dwt, 900 gt":
        ("SEA STAR", "9000001", "Tanker", "In Service/Commission", 1234.5, 900.0),
    " A(1) – Bulk, Dry, Laid-Up, 7 gt": ("A", "1", "Bulk, Dry", "Laid-Up", None, 7.0),
    "B (2) — Tug, Broken Up; sold": ("B", "2", "Tug", "Broken Up", None, None),
    "C (x) (3) - Tug, To Be Broken Up, 5 dwt": ("C (x)", "3", "Tug", "To Be Broken Up", 5.0, None),
    "D (4) - Tug, In Casualty or Repairing": ("D", "4", "Tug", "In Casualty or Repairing", None, None),
    "E (5) - Tug, laid-up": ("E (5) - Tug, laid-up", None, None, None, None, None),
    "(6) - Tug, Laid-Up": ("(6) - Tug, Laid-Up", None, None, None, None, None),
    "F (7) - Tug, Laid-Up, 12,34 dwt, 5 gt": ("F", "7", "Tug", "Laid-Up", None, None),
    "G (8) - Tug, Laid-Up,\u00a012345.25\u00a0dwt , 5 gt": ("G", "8", "Tug", "Laid-Up", 12345.25, None),
    "H (9) - Tug, Laid-Up, 0,123 dwt, 1e3 gt": ("H", "9", "Tug", "Laid-Up", None, None),
    "I (10) - Tug, Laid-Up, 007 dwt, 12,345,678.5gt": ("I", "10", "Tug", "Laid-Up", 7.0, 12345678.5),
    "J (11) - Tug, Laid-Up, Flag, 5 gt": ("J", "11", "Tug", "Laid-Up", None, None),
    " NO CODE ": ("NO CODE", None, None, None, None, None),
}


def test_vessel_cells(spark):
    rows = spark.createDataFrame([(c,) for c in CELLS], "raw string")
    got = {r["raw"]: tuple(r["v"]) for r in rows.select("raw", parse_vessel(F.col("raw")).alias("v")).collect()}
    assert got == CELLS


def test_null_vessel_cell(spark):
    rows = spark.createDataFrame([(None,)], "raw string")
    assert rows.select(parse_vessel(F.col("raw")).alias("v")).first()["v"] is None


def test_column_of_vessel_cells_needs_no_interpreted_expression(spark):
    rows = add_vessel(spark.createDataFrame([(c,) for c in [*CELLS, None]], "raw string"), "raw", "v")
    assert {r["raw"]: r["v"] and tuple(r["v"]) for r in rows.collect()} == {**CELLS, None: None}
    assert "lambda" not in rows._jdf.queryExecution().toString()


def test_strip_takes_all_white_space(spark):
    """Each white space character around a text that holds it too."""
    rows = spark.createDataFrame([(f"{c}{c}a{c}b{c}",) for c in WHITE_SPACE], "raw string")
    assert [r[0] for r in rows.select(strip(F.col("raw"))).collect()] == [f"a{c}b" for c in WHITE_SPACE]
    assert [r[0] for r in rows.select(strip_cells(F.col("raw"))).collect()] == [f"a{c}b" for c in WHITE_SPACE]
    assert all(c.isspace() for c in WHITE_SPACE)


def test_large_dictionary_and_empty_prefix(spark):
    lines = spark.createDataFrame(
        [(1, "At  East 7"), (2, "at place 599 b"), (3, "With X"), (4, None), (5, "AT nowhere"), (6, "at ")],
        "id int, details string")
    entries = [(f"place{k}", f"P{k}", 1000 - k) for k in range(600)] + [("east", "E", 1)]
    small = spark.createDataFrame(entries, "prefix string, port string, priority int")
    got = dict(match_ports(lines, "details", small, "id").select("id", "port_matched").collect())
    assert got == {1: "E", 2: "P599", 3: None, 4: None, 5: None, 6: None}
    full = small.union(spark.createDataFrame([("", "ANY", 5000)], small.schema))
    got = dict(match_ports(lines, "details", full, "id").select("id", "port_matched").collect())
    assert got == {1: "E", 2: "P599", 3: None, 4: None, 5: "ANY", 6: None}
