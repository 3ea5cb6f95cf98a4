"""Recommender training lines: ``<label>TAB<name>:<value>;<name>:<value>...``.

A line is valid when it has a tab, the text before the first tab is exactly
``1`` or ``-1``, and splitting the rest on ``;`` (dropping empty items) leaves
at least one item. A feature name is an item's text before its first colon;
values are ignored. Names are kept exactly as written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """All lines with ``label``, ``features`` and ``reason`` (null when valid)."""
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    label_text = F.when(tab > 0, F.expr(f"substring({line_col}, 1, instr({line_col}, '\t') - 1)"))
    rest = F.expr(f"substring({line_col}, instr({line_col}, '\t') + 1)")
    items = F.filter(F.split(rest, ";", -1), lambda x: x != "")
    names = F.transform(items, lambda x: F.substring_index(x, ":", 1))
    reason = (
        F.when(line.isNull() | (line == ""), F.lit("empty line"))
        .when(tab == 0, F.lit("no tab"))
        .when(~label_text.isin("1", "-1"), F.lit("unknown label"))
        .when(F.size(items) == 0, F.lit("no features"))
    )
    return lines.select(
        F.col(id_col).alias("line_id"),
        F.when(label_text == "1", 1.0).when(label_text == "-1", 0.0).alias("label"),
        names.alias("features"),
        reason.alias("reason"),
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_id", "label", "features")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "reason")


def format_lines(rows: DataFrame, id_col: str, label: Column, features: Mapping[str, Column]) -> DataFrame:
    """The opposite of ``parse_lines``: one line per row, its features written
    ``name=value:1`` in the given order.

    Null values, and those holding a character with a meaning in such lines
    (tab, line break, colon, semicolon), give no feature, so that reading a
    line gives back what was written.
    """
    items = [
        F.when(~value.cast("string").rlike("[\\t\\n\\r:;]"), F.concat(F.lit(f"{name}="), value.cast("string"), F.lit(":1")))
        for name, value in features.items()
    ]
    sign = F.when(label == 1, "1").otherwise("-1")
    return rows.select(id_col, F.concat(sign, F.lit("\t"), F.concat_ws(";", *items)).alias("line"))
