"""Corrections to the event logs before features are built from them.

Variants of one offer's text become one, rows that no feature can use are set aside, and repeated deliveries go.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.schemas import AMOUNT, ITEM, TIME, USER

# every character with the Unicode property White_Space
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
CLEAN_COLUMNS = ("source", USER, ITEM, TIME, "received_at", AMOUNT)


def trimmed(text: Column) -> Column:
    """``text`` without white space at both ends; null if nothing is left."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


@F.pandas_udf(T.StringType())
def _lower_composed(text: pd.Series) -> pd.Series:
    return text.map(lambda x: unicodedata.normalize("NFC", x.lower()), na_action="ignore")


def unified_text(text: Column) -> Column:
    """``text`` trimmed, lower-cased and in Unicode form NFC, which Spark has no function for.

    Only texts with other than ASCII characters leave the JVM.
    """
    own = trimmed(text)
    plain = F.octet_length(own) == F.length(own)
    return F.when(plain, F.lower(own)).otherwise(_lower_composed(F.when(~plain, own)))


def checked_events(events: DataFrame) -> DataFrame:
    """``events`` with ``clean_user``, ``clean_item``, ``corrected`` (a text has changed) and ``reason``.

    ``reason`` names the keys that are missing after the correction; it is empty for a usable row.
    """
    out = events.withColumn("clean_user", trimmed(F.col(USER))).withColumn("clean_item", unified_text(F.col(ITEM)))
    missing = [F.when(F.col(c).isNull(), F.lit(f"no {name}")) for c, name in (("clean_user", USER), ("clean_item", ITEM), (TIME, TIME))]
    changed = ~F.col("clean_user").eqNullSafe(F.col(USER)) | ~F.col("clean_item").eqNullSafe(F.col(ITEM))
    return out.withColumn("corrected", changed).withColumn("reason", F.concat_ws(", ", *missing))


def clean_events(checked: DataFrame) -> DataFrame:
    """The different usable rows, corrected, with ``copies`` and ``corrected``: how many rows each stands for, and how
    many of those had other text."""
    rows = checked.select("source", F.col("clean_user").alias(USER), F.col("clean_item").alias(ITEM), TIME, "received_at",
                          AMOUNT, "corrected", (F.col("reason") == "").alias("usable"))
    # a filter on the item would parse each payload twice, so unusable groups are dropped after the grouping
    return (rows.groupBy(*CLEAN_COLUMNS)
            .agg(F.count("*").alias("copies"), F.count_if("corrected").alias("corrected"), F.min("usable").alias("usable"))
            .where("usable").drop("usable"))


def quarantined_events(checked: DataFrame) -> DataFrame:
    """The rows that no feature can use, with their original values and the reason."""
    return checked.where("reason <> ''").drop("clean_user", "clean_item", "corrected")
