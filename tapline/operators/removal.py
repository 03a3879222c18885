"""Removal of users from tables and raw lines, for test accounts and people who ask for deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.schemas import USER

# The characters with the Unicode property White_Space.
WHITE_SPACE = "".join(map(chr, [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                0x202F, 0x205F, 0x3000]))


def without_users(rows: DataFrame, users: DataFrame, column: str = USER) -> DataFrame:
    """``rows`` without those of the listed ``users(user_id)``; white space around a row's id doesn't count.

    Rows without an id stay, and so do repeats. The list may be long: Spark broadcasts it only if it is small.
    """
    listed = users.select(F.col(USER).alias("_listed")).distinct()
    return rows.join(listed, F.btrim(F.col(column), F.lit(WHITE_SPACE)) == F.col("_listed"), "left_anti")


def without_mentions(lines: DataFrame, users: DataFrame, column: str = "line") -> DataFrame:
    """``lines`` without those whose text names a listed user: the id with no further digit on either side.

    It needs no parsing, so broken lines go too. Ids must be made of digits; others raise ``ValueError``. Each line's
    numbers are looked up in the list, so the work doesn't grow with the list's length.
    """
    odd = users.where(~F.col(USER).rlike(r"\A[0-9]+\z")).first()
    if odd:
        raise ValueError(f"can't look for {odd[USER]!r} in raw lines: not a number")
    listed = users.select(F.col(USER).alias("_listed")).distinct()
    numbers = F.array_distinct(F.regexp_extract_all(column, F.lit("[0-9]+"), F.lit(0)))
    naming = (lines.select(F.col(column).alias("_text"), F.explode(numbers).alias("_listed"))
              .join(listed, "_listed", "left_semi").select("_text").distinct())
    return lines.join(naming, F.col(column) == F.col("_text"), "left_anti")
