"""A feature table's summary as Markdown lines ``(line_no, line)``.

Counts carry thousands separators, shares of missing values one decimal, and other numbers two. A value that can't be
computed is shown as a dash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _number(column: str, decimals: int = 0, factor: float = 1.0) -> Column:
    return F.coalesce(F.format_number(F.col(column).cast("double") * factor, decimals), F.lit("-"))


def _facts(frame: DataFrame, first_line: int, title: str, facts: dict[str, Column]) -> DataFrame:
    """A section: its title, and a list with one line for each fact of a one-row frame."""
    lines = [F.lit(f"## {title}"), *[F.concat(F.lit(f"- {name}: "), value) for name, value in facts.items()], F.lit("")]
    return frame.select(F.posexplode(F.array(*lines)).alias("n", "line")).select(
        (F.col("n") + first_line).alias("line_no"), "line")


def report_lines(summary: DataFrame, clicks: DataFrame | None, audience: DataFrame | None, rows: DataFrame,
                 column_count: int, title: str = "Feature table") -> DataFrame:
    """Size, clicks and audience (where given), then a table with one line for each column of ``summary``."""
    parts = [_facts(rows, 0, title, {"rows": _number("row_count"), "columns": F.lit(str(column_count)),
                                     "written": F.date_format(F.localtimestamp(), "yyyy-MM-dd HH:mm")})]
    if clicks is not None:
        parts.append(_facts(clicks, 10, "Clicks", {
            "impressions": _number("impressions"), "clicked": _number("clicks"),
            "share clicked": F.concat(_number("click_rate", 2, 100.0), F.lit(" %"))}))
    if audience is not None:
        parts.append(_facts(audience, 20, "Audience", {
            "users": _number("unique_users"), "rows for each user": _number("rows_per_user", 2)}))
    spread = F.concat(_number("mean", 2), F.lit(" ± "), _number("std", 2))
    span = F.concat_ws(" to ", F.col("min_ts").cast("string"), F.col("max_ts").cast("string"))
    values = (F.when(F.col("distinct_count").isNotNull(), F.concat(_number("distinct_count"), F.lit(" different")))
              .when(F.col("min_ts").isNotNull(), span).when(F.col("mean").isNotNull(), spread).otherwise("-"))
    cells = F.concat(F.lit("| "), F.concat_ws(" | ", "column_name", "data_type", _number("null_count"),
                                              F.concat(_number("null_percent", 1), F.lit(" %")), values), F.lit(" |"))
    head = rows.select(F.posexplode(F.array(F.lit("| column | type | missing | share | values |"),
                                            F.lit("|---|---|---|---|---|"))).alias("n", "line"))
    parts.append(head.select((F.col("n") + 30).alias("line_no"), "line"))
    # one row for each column of the table, so one ordered window is enough
    parts.append(summary.select((F.row_number().over(Window.orderBy("column_name")) + 31).alias("line_no"),
                                cells.alias("line")))
    return reduce(DataFrame.unionByName, parts)
