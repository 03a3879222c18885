"""The orders in which users commonly see offers before they pay.

Paths grow from their end: if a path has too few payers, so has every longer one that ends with it. All days on which a
user saw offers stand in one row, so a step counts the users of each longer path where they are stored, and only these
counts are shuffled. Offers that too few payers have seen at all can't be on a common path and are left out before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.schemas import ITEM, TIME, USER
from tapline.sources.sinks import kept_table

USERS_AT_ONCE = 2_000
PATHS_AT_ONCE = 1 << 16  # of all users, while they are extended
COUNTS = "level int, parent long, offer long, users long"


def _day_places(days: np.ndarray, gap_days: int) -> np.ndarray:
    """A place for each day. Days up to ``gap_days`` apart keep their distance; longer gaps shrink."""
    known, number = np.unique(days, return_inverse=True)
    return np.concatenate([[0], np.cumsum(np.minimum(np.diff(known), gap_days + 1))])[number]


def _days_before(masks: np.ndarray, gap_days: int) -> np.ndarray:
    """The places 1 to ``gap_days`` before those in ``masks``, which hold 64 places a word."""
    found = np.zeros_like(masks)
    for _ in range(gap_days):
        both = masks | found
        found = both >> np.uint64(1)
        found[:, :-1] |= both[:, 1:] << np.uint64(63)
    return found


class _SeenOffers:
    """The days on which some users saw each offer, as one row of bits per user and offer.

    ``ends`` has those on which a path can end: all, or with ``before_pay`` those soon before a payment.
    """

    def __init__(self, batch: pa.RecordBatch, offers: int, gap_days: int, before_pay: bool):
        seen, paid = batch.column(0), batch.column(1)
        user = np.repeat(np.arange(len(seen)), np.diff(seen.offsets.to_numpy()))
        offer, day = (seen.flatten().field(i).to_numpy() for i in (0, 1))
        if before_pay:
            payer = np.repeat(np.arange(len(paid)), np.diff(paid.offsets.to_numpy()))
            lowest = min(day.min(initial=0), paid.flatten().to_numpy().min(initial=0))
            ending = np.isin((day - lowest) * len(seen) + user, (paid.flatten().to_numpy() - lowest) * len(seen) + payer)
        else:
            ending = np.ones(len(day), dtype=bool)
        place = _day_places(day, gap_days)
        pairs, pair = np.unique(user * offers + offer, return_inverse=True)
        self.user, self.offer = pairs // offers, pairs % offers
        self.first = np.searchsorted(self.user, np.arange(len(seen) + 1))
        self.days, self.ends = (np.zeros((len(pairs), place.max(initial=0) // 64 + 1), dtype=np.uint64) for _ in range(2))
        bit = np.uint64(1) << (place % 64).astype(np.uint64)
        np.bitwise_or.at(self.days, (pair, place // 64), bit)
        np.bitwise_or.at(self.ends, (pair[ending], place[ending] // 64), bit[ending])

    def extended(self, user: np.ndarray, path: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """Users' paths with each offer that the user saw on a day in ``before``: user, path, offer and those days."""
        found = [(self.user[:0], path[:0], self.offer[:0], before[:0])]
        for start in range(0, len(user), PATHS_AT_ONCE):
            own = slice(start, start + PATHS_AT_ONCE)
            sizes = self.first[user[own] + 1] - self.first[user[own]]
            state = np.repeat(np.arange(start, start + len(sizes)), sizes)
            pair = np.arange(len(state)) + np.repeat(self.first[user[own]] - np.cumsum(sizes) + sizes, sizes)
            days = before[state] & self.days[pair]
            some = days.any(axis=1)
            found.append((user[state[some]], path[state[some]], self.offer[pair[some]], days[some]))
        return tuple(np.concatenate(parts) for parts in zip(*found))


def _path_users(users: DataFrame, levels: list[np.ndarray], offers: int, gap_days: int, before_pay: bool) -> DataFrame:
    """Distinct users per path. A path is ``parent``, the place of its rest in the level before, and its first ``offer``.

    ``levels`` holds the common paths of 1, 2, ... offers as sorted ``parent * offers + offer``. With ``before_pay``, all
    paths one offer longer are counted, by their payers; else the common ones, by their viewers.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, USERS_AT_ONCE):
                # taken, not sliced, so that offsets begin at 0
                rows = batch.take(pa.array(range(start, min(start + USERS_AT_ONCE, batch.num_rows))))
                seen = _SeenOffers(rows, offers, gap_days, before_pay)
                some = seen.ends.any(axis=1)
                user, path, offer, days = seen.user[some], np.zeros(int(some.sum()), dtype=np.int64), seen.offer[some], seen.ends[some]
                for level, common in enumerate(levels):
                    key = path * offers + offer
                    place = np.searchsorted(common, key)
                    known = common[np.minimum(place, len(common) - 1)] == key
                    user, path, days = user[known], place[known], days[known]
                    if not before_pay:
                        yield counted(level, common[path])
                        if level == len(levels) - 1:
                            break
                    user, path, offer, days = seen.extended(user, path, _days_before(days, gap_days))
                if before_pay:
                    yield counted(len(levels), path * offers + offer)

    def counted(level: int, keys: np.ndarray) -> pa.RecordBatch:
        # a user has each path once
        found, users = np.unique(keys, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), level, dtype=np.int32)), pa.array(found // offers),
                                           pa.array(found % offers), pa.array(users)], ["level", "parent", "offer", "users"])

    return users.mapInArrow(work, COUNTS).groupBy("level", "parent", "offer").agg(F.sum("users").alias("users"))


def paths_to_payment(prints: DataFrame, pays: DataFrame, gap_days: int = 7, pay_days: int = 7, least: int = 5,
                     least_percent: float = 0.2) -> DataFrame:
    """Paths of different offers with their distinct payers and viewers.

    A viewer saw the offers in this order, each 1 to ``gap_days`` after the one before. A payer also paid within
    ``pay_days`` of the last. Listed are paths with at least ``least`` payers and ``least_percent`` of all users who
    paid. Rows without user, offer or time don't count, nor does what a payment was for.
    """
    spark = prints.sparkSession
    day = F.unix_date(F.to_date(TIME))
    paid = (pays.where(F.col(USER).isNotNull() & F.col(TIME).isNotNull())
            .select(USER, F.explode(F.sequence(day - pay_days, day)).alias("day"))
            .groupBy(USER).agg(F.collect_set("day").alias("paid")))
    # integers keep the limit exact: 1,000 times the percentage
    payers = paid.count()
    limit = max(least, -(-payers * round(least_percent * 1000) // 100_000))
    seen = kept_table(prints.where(F.col(USER).isNotNull() & F.col(TIME).isNotNull())
                      .select(USER, ITEM, day.alias("day")).distinct().where(F.col(ITEM).isNotNull()), "seen-offers")
    offers = kept_table(seen.select(USER, ITEM).distinct().join(paid, USER, "left_semi").groupBy(ITEM).count()
                        .where(F.col("count") >= limit)
                        .select(ITEM, (F.row_number().over(Window.orderBy(ITEM)) - 1).cast("long").alias("offer")), "common-offers")
    size = offers.count()
    users = kept_table(seen.join(F.broadcast(offers), ITEM).groupBy(USER)
                       .agg(F.collect_list(F.struct("offer", F.col("day").cast("long").alias("day"))).alias("seen"))
                       .join(paid, USER, "left")
                       .select("seen", F.coalesce(F.col("paid").cast("array<long>"), F.array().cast("array<long>")).alias("paid")),
                       "users-offers")
    levels, paths, common = [], [[()]], []
    while True:
        grown = (_path_users(users.where(F.size("paid") > 0), levels, size, gap_days, before_pay=True)
                 .where(F.col("users") >= limit).orderBy("parent", "offer").collect())
        grown = [r for r in grown if r.offer not in paths[-1][r.parent]]
        if not grown:
            break
        levels.append(np.array([r.parent * size + r.offer for r in grown], dtype=np.int64))
        paths.append([(r.offer, *paths[-1][r.parent]) for r in grown])
        common += [(len(levels) - 1, r.parent, r.offer, list(path), r.users) for r, path in zip(grown, paths[-1])]
    if not levels:
        return spark.createDataFrame([], "path array<string>, payers long, viewers long")
    counted = spark.createDataFrame(common, "level int, parent long, offer long, numbers array<int>, payers long")
    names = offers.agg(F.array_sort(F.collect_list(F.struct("offer", ITEM)))[ITEM].alias("names"))
    return (counted.join(_path_users(users, levels, size, gap_days, before_pay=False), ["level", "parent", "offer"])
            .crossJoin(F.broadcast(names))
            .select(F.transform("numbers", lambda n: F.col("names")[n]).alias("path"), "payers", F.col("users").alias("viewers")))
