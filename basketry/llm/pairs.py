"""Comparing the members of groups pair by pair, however large a group is, and joining what is linked."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm import tables

#: Members of a block: a task compares two blocks of a group at a time.
WIDTH = 512
KEYS = ["group", "low", "high"]


def blocked(members: DataFrame) -> DataFrame:
    """Rows of every group of two or more, sorted so that each pair of blocks stands together.

    ``members`` has group and id. Large groups are dealt into blocks by a hash of
    the id, and each pair of blocks is a piece of work of its own, so no task
    holds more than two blocks. Rows where low equals high compare within one
    block, the others only across two.
    """
    sizes = members.groupBy("group").count().filter("count > 1")
    dealt = members.join(sizes, "group").withColumn("blocks", F.ceil(F.col("count") / WIDTH))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "partner")).withColumn("high", F.greatest("block", "partner"))
    return dealt.drop("count", "blocks", "partner").repartition(*KEYS).sortWithinPartitions(*KEYS)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows as tables that never cut a piece of work."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = np.stack([table.column(k).to_numpy() for k in KEYS])
        last = int((keys == keys[:, -1:]).all(0).argmax())
        if last:
            yield table.slice(0, last).combine_chunks()
        rest = table.slice(last)
    if rest is not None:
        yield rest.combine_chunks()


def piece_numbers(keys: np.ndarray) -> np.ndarray:
    """The number of the piece of work that each row belongs to, from 0."""
    return np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0))])


def pairs_of(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs that the pieces of work in ``table`` compare, some at a time."""
    keys = np.stack([table.column(k).to_numpy() for k in KEYS])
    piece = piece_numbers(keys)
    inside, block = keys[1] == keys[2], table.column("block").to_numpy()
    left, away, held = np.arange(len(piece)), 1, []
    while True:
        left = left[left + away < len(piece)]
        left = left[piece[left + away] == piece[left]]
        if not len(left):
            break
        chosen = left[inside[left] | (block[left] != block[left + away])]
        held.append((chosen, chosen + away))
        away += 1
        if sum(len(a) for a, _ in held) > 100_000:
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def least_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the least row that links lead to."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links(members: DataFrame, linked: Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> DataFrame:
    """Compare the pairs within each group; per id and piece of work, the weight linked and an id that links lead to.

    ``members`` has group, id, weight and what ``linked`` needs: it gets a table
    and returns a test of pairs of its rows. The result has a row for a member,
    not for a pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            test, found = linked(table), []
            for left, right in pairs_of(table):
                true = test(left, right)
                found.append((left[true], right[true]))
            if not sum(len(a) for a, _ in found):
                continue
            left, right = map(np.concatenate, zip(*found))
            ids, weight = table.column("id").to_numpy(), table.column("weight").to_numpy()
            total = np.zeros(len(ids), np.int64)
            np.add.at(total, left, weight[right])
            np.add.at(total, right, weight[left])
            rows = np.flatnonzero(total)
            other = ids[least_linked(len(ids), left, right)[rows]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[rows], other, total[rows])], names=["id", "other", "links"])

    return blocked(members).mapInArrow(run, "id long, other long, links long")


def connections(members: DataFrame, linked: Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> DataFrame:
    """Pairs of ids, id and other, that connect the same members as all links within groups do.

    Takes what ``links`` takes, for when it only matters who is connected. Each
    block of a group is compared by itself, with the group's first member as a
    guest, and pairs that are connected already are skipped. Only members that
    don't reach the first one this way meet the other blocks. The work on a
    group of copies thus grows with its size, not with its square.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            test, ids = linked(table), table.column("id").to_numpy()
            keys = np.stack([table.column(k).to_numpy() for k in KEYS])
            piece, rows = piece_numbers(keys), np.arange(len(ids))
            first = np.searchsorted(piece, piece)
            label = rows
            # Across two blocks, rows of one side aren't compared, so only single blocks start with their first row.
            guests = [(first[rows != first], rows[rows != first])] if (keys[1] == keys[2]).all() else []
            for left, right in chain(guests, pairs_of(table)):
                new = label[left] != label[right]
                left, right = left[new], right[new]
                true = test(left, right)
                if true.any():
                    label = least_linked(len(ids), np.concatenate([rows, left[true]]), np.concatenate([label, right[true]]))
            apart = (label != label[first]) & (table.column("blocks").to_numpy() > 1)
            told = apart | (label != rows)
            columns = (keys[0][told], ids[told], ids[label[told]], apart[told])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["group", "id", "other", "apart"])

    def compared(pieces: DataFrame, label: str) -> DataFrame:
        pieces = pieces.repartition(*KEYS).sortWithinPartitions(*KEYS, "later")
        return tables.stored(pieces.mapInArrow(run, "group long, id long, other long, apart boolean"), label)

    def each(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("count"), F.min("id").alias("first")).filter("count > 1")
    dealt = members.join(sizes.select("group", "first", F.ceil(F.col("count") / WIDTH).alias("blocks")), "group")
    dealt = dealt.withColumn("later", F.col("id") != F.col("first")).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    own = dealt.withColumn("block", F.explode(F.when(F.col("later"), F.array("block")).otherwise(each("blocks"))))
    found = compared(own.withColumn("low", F.col("block")).withColumn("high", F.col("block")), "connections")

    apart = found.filter("apart").select("group", "id")
    if apart.isEmpty():
        return found.select("id", "other")
    # One side has the members that are apart, the other all members; a piece holds a block of each.
    parts = apart.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / WIDTH).alias("parts"))
    everyone = dealt.join(parts, "group")
    some = everyone.join(apart, ["group", "id"]).withColumn("low", F.pmod(F.xxhash64("id"), "parts")).withColumn("high", F.explode(each("blocks")))
    everyone = everyone.withColumn("low", F.explode(each("parts"))).withColumn("high", F.col("block"))
    sides = [side.withColumn("high", -1 - F.col("high")).withColumn("block", F.lit(n).cast("long")) for n, side in enumerate((some, everyone))]
    return found.union(compared(sides[0].unionByName(sides[1]), "connections-across")).select("id", "other")


def components(edges: DataFrame) -> DataFrame:
    """The least id that each linked id can reach: id and component.

    ``edges`` has id and other. Rounds of joins let every id's larger neighbours
    and then its smaller ones point to its least, which turns each component into
    a star in few rounds. Each round is stored, so a lost executor repeats one at most.
    """
    current = edges.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).filter("id != other").distinct()
    current, before = tables.stored(current, "links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "other")), F.sum(F.col("other").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select("id", F.col("other").alias("component")).union(current.select("other", "other").distinct())
        before = state
        both = current.union(current.select("other", "id"))
        least = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
        larger = both.join(least, "id").filter("other > id").select(F.col("other").alias("id"), F.col("least").alias("other")).distinct()
        least = larger.groupBy("id").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "id").filter("other != least").select(F.col("other").alias("id"), F.col("least").alias("other"))
        current = tables.stored(smaller.union(least).distinct(), "links")
