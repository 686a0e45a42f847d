"""Vessel cell parsing: ``NAME (CODE) - Type, Status[, n dwt][, n gt]``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import strip, strip_cells

# Vessel statuses recognised in the cell, case-sensitive.
VESSEL_STATUSES = (
    "In Service/Commission",
    "In Casualty or Repairing",
    "Laid-Up",
    "To Be Broken Up",
    "Broken Up",
)

VESSEL_FIELDS = ("vessel_name", "vessel_code", "vessel_type",
                 "in_service_commission", "dwt", "gt")


# A cell opens with the code in brackets and a dash (hyphen, en or em dash)
# after at least one character of name; its status follows a comma.
_CODE_AND_DASH = r"(?sU)(?<=.)\(\d+\)\s*[-\u2013\u2014]"
_STATUS = r"(?sU)(?<=.),\s*(?:" + "|".join(VESSEL_STATUSES) + ")"
# A number with decimals and with commas where writing it out puts them.
_NUMBER = r"(?:[0-9]+|[1-9][0-9]{0,2}(?:,[0-9]{3})+)(?:\.,*[0-9][0-9,]*)?"
_DWT = rf"(?U)^,\s*({_NUMBER})\s*dwt"
_GT = rf"(?U)^(?:,\s*{_NUMBER}\s*dwt)?,\s*({_NUMBER})\s*gt"


def _found(text: Column, pattern: str, group: int = 0) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def _around(text: Column, cut: Column) -> tuple[Column, Column]:
    """The text before and after ``cut``, which follows at least one character."""
    start = F.position(cut, text, F.lit(2))
    return F.substring(text, F.lit(1), start - 1), F.substring(text, start + F.length(cut), F.length(text))


def _find_code(v: dict[str, Column]) -> dict[str, Column]:
    return {**v, "cut": _found(v["cell"], _CODE_AND_DASH)}


def _cut_at_code(v: dict[str, Column]) -> dict[str, Column]:
    name, tail = _around(v["cell"], v["cut"])
    return {"cell": v["cell"], "name": strip(name), "code": _found(v["cut"], r"(?U)\d+"), "tail": tail}


def _find_status(v: dict[str, Column]) -> dict[str, Column]:
    return {**v, "cut": _found(v["tail"], _STATUS)}


def _cut_at_status(v: dict[str, Column]) -> dict[str, Column]:
    cut, known = v["cut"], v["cut"].isNotNull()
    kind, rest = _around(v["tail"], cut)
    return {"vessel_name": F.when(known, v["name"]).otherwise(v["cell"]),
            "vessel_code": F.when(known, v["code"]),
            "vessel_type": strip(kind),
            "in_service_commission": F.coalesce(*[F.when(cut.endswith(s), F.lit(s)) for s in VESSEL_STATUSES]),
            "rest": rest}


def _read_tonnages(v: dict[str, Column]) -> dict[str, Column]:
    named = {k: c for k, c in v.items() if k != "rest"}
    return {**named, **{field: F.translate(_found(v["rest"], pattern, 1), ",", "").try_cast("double")
                        for field, pattern in (("dwt", _DWT), ("gt", _GT))}}


# The cell is cut at its code, then at its status; tonnages are read off the rest in
# order. Each step refers to the values of the one before, several times to some.
_STEPS = (_find_code, _cut_at_code, _find_status, _cut_at_status, _read_tonnages)


def add_vessel(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, a struct of the six vessel fields parsed from the cells in column ``text``.

    Without a code, a dash and a known status the vessel's name is the
    stripped text and the other fields are null; a null cell gives a null
    struct. Every step is a projection of its own, so that Spark computes each
    value once and compiles all of them.
    """
    kept = df.columns
    values = {"cell": strip_cells(F.col(text))}
    for step in (*_STEPS, None):
        df = df.select(*kept, *[value.alias(f"_vessel_{field}") for field, value in values.items()])
        values = {field: F.col(f"_vessel_{field}") for field in values}
        if step:
            values = step(values)
    record = F.struct(*[values[field].alias(field) for field in VESSEL_FIELDS])
    return df.select(*kept, F.when(F.col(text).isNotNull(), record).alias(name))


def parse_vessel(raw: Column) -> Column:
    """The struct of ``add_vessel`` as one expression, for single cells.

    It is interpreted, which takes several times as long as ``add_vessel``.
    """
    def after(steps, values: dict[str, Column]) -> Column:
        if not steps:
            return F.struct(*[values[field].alias(field) for field in VESSEL_FIELDS])
        held = F.array(F.struct(*[value.alias(field) for field, value in values.items()]))
        return F.get(F.transform(held, lambda v: after(steps[1:], steps[0]({field: v[field] for field in values}))), 0)

    return F.when(raw.isNotNull(), after(_STEPS, {"cell": strip(raw)}))
