"""DuckDB SQL that states what the queries return, used to test them.

Each ``NAME.sql`` is the SQL of query NAME over views named after the input
tables. Files starting with ``_`` are shared common-table-expression bodies,
spliced in where a query says ``{rows}``, ``{transactions}`` and so on.
Small macros keep the text close to its meaning: ``{strip(x)}`` removes
leading and trailing white space (the no-break space included) and
``{iso}``, ``{dmy}``, ``{decimal}``, ``{code_and_dash}``, ``{status}``, ``{ws}`` are the
patterns of the log's formats; ``{figure(x)}`` reads column x as a number with thousands commas. ``{@NAME}`` stands for the whole SQL of query
NAME, for queries stated in terms of others.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

# White space as Java's Unicode-aware \s sees it, for DuckDB's regex engine.
WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
PATTERNS = {
    "ws": WS,
    "iso": r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:[0-5]?\d",
    "dmy": r"\d{1,2} [A-Za-z]{3} \d{4} \d{1,2}:\d{1,2}",
    "decimal": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "code_and_dash": r"\([0-9]+\)" + WS + r"*[-–—]",
    "status": r"," + WS + r"*(In Service/Commission|In Casualty or Repairing|Laid-Up|To Be Broken Up|Broken Up)",
}
# Slots of the wide transaction table.
N_SLOTS = 9
_SLOT_FIELDS = ("supplier", "start_STS", "starthour_STS", "end_STS", "endhour_STS", "duration_STS")
_QUERY = re.compile(r"\{@(\w+)\}")
_FIGURE = re.compile(r"\{figure\((\w+)\)\}")
_STRIP = re.compile(r"\{strip\(((?:[^{}()]|\((?:[^()]|\([^()]*\))*\))*)\)\}")


def _generated() -> dict[str, str]:
    return {
        "slot_pivot": ",\n           ".join(
            f"max({f}) FILTER (WHERE sts_seq = {k}) AS {f}{k}"
            for k in range(1, N_SLOTS + 1) for f in _SLOT_FIELDS),
        "slot_columns": ", ".join(f"w.{f}{k}" for k in range(1, N_SLOTS + 1) for f in _SLOT_FIELDS),
        "suppliers": ", ".join(f"supplier{k}" for k in range(1, N_SLOTS + 1)),
        "slot_duration_sum": " + ".join(f"coalesce(duration_STS{k}, 0)" for k in range(1, N_SLOTS + 1)),
    }


def _figure(column: str) -> str:
    """A number of digits, or of groups of three with commas between them, and decimals."""
    groups = f"string_split(split_part({column}, '.', 1), ',')"
    return (f"CASE WHEN regexp_full_match({column}, '[0-9,]+|[0-9,]+[.][0-9]+')"
            f" AND length({groups}[1]) > 0 AND (len({groups}) = 1 OR length({groups}[1]) <= 3)"
            f" AND len(list_filter({groups}[2:], lambda g: length(g) <> 3)) = 0"
            f" THEN TRY_CAST(replace({column}, ',', '') AS DOUBLE) END")


def _expand(text: str, fragments: dict[str, str]) -> str:
    text = _QUERY.sub(lambda m: (_HERE / f"{m.group(1)}.sql").read_text(), text)
    fragments = {**fragments, **_generated()}
    for _ in range(4):
        for name, body in fragments.items():
            text = text.replace("{" + name + "}", body)
    text = _FIGURE.sub(lambda m: _figure(m.group(1)), text)
    text = _STRIP.sub(lambda m: f"regexp_replace({m.group(1)}, '^{WS}+|{WS}+$', '', 'g')", text)
    for name, pat in PATTERNS.items():
        text = text.replace("{" + name + "}", pat)
    return text


def _fragments() -> dict[str, str]:
    return {p.stem[1:]: p.read_text() for p in sorted(_HERE.glob("_*.sql"))}


def read_sql(name: str) -> str:
    """The expanded DuckDB SQL of query ``name``."""
    return _expand((_HERE / f"{name}.sql").read_text(), _fragments())


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has a .sql file here."""
    return {p.stem: read_sql(p.stem) for p in sorted(_HERE.glob("[!_]*.sql"))}
