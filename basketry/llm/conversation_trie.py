"""The trie of conversation prefixes: which conversations begin alike, and how much text that saves.

The trie is built by cutting at half depth. A cut splits every sequence into an
upper half and a lower one; the lower halves fall into one forest for each
distinct upper half, and a hash of that half is the forest's name. Upper trie and
lower forests are cut again at the same time, down to blocks of a few turns, so a
conversation of n turns takes about log2(n) steps, and one very long conversation
is spread over many tasks like any other rows. Totals over subtrees take the same cuts in the other
direction: what a lower forest adds up to is grafted onto everything above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.operators.lookups import looked_up

Pair = tuple[Column, Column]
NAME = ["name", "name2"]
#: Ids that travel together as one text on their way to a digest.
CHUNK = 4096
#: Turns that one row holds, where cutting on would cost more than it spreads.
BLOCK = 32
NOTHING = hashlib.sha256(b"").hexdigest()


def pair(prefix: str = "") -> Pair:
    return F.col(f"{prefix}a"), F.col(f"{prefix}b")


def hashed(*values: Column) -> Pair:
    """128 bits that stand for ``values``."""
    return F.xxhash64(*values), F.xxhash64(F.lit(1), *values)


def summed(left: Pair, right: Pair) -> Pair:
    return left[0] + right[0], left[1] + right[1]


def before_blocks(blocks: DataFrame, join: Callable[[Pair, Pair], Pair], longest: int) -> DataFrame:
    """sequence, at, before_a and before_b: what all earlier blocks of the sequence join to, (0, 0) for the first.

    ``blocks`` has sequence, at (from 0 without gaps), length (blocks of the
    sequence) and the pair a and b. ``longest`` is the greatest length. Each call
    joins neighbours and leaves the sequence of half as many blocks to the next
    call; both halves of a joined block then learn at once what comes before them.
    """
    nothing = F.lit(0).cast("long")
    alone = blocks.filter("length = 1").select("sequence", "at", nothing.alias("before_a"), nothing.alias("before_b"))
    if longest <= 1:
        return alone
    second = F.col("at") % 2 == 1
    sides = [
        F.max(F.when(second if side == "right" else ~second, F.col(c))).alias(f"{side}_{c}")
        for side in ("left", "right") for c in ("a", "b")
    ]
    halves = blocks.filter("length > 1").groupBy("sequence", F.shiftright("at", 1).alias("half"))
    halves = halves.agg(F.shiftright(F.max("length") + 1, 1).alias("length"), *sides)
    left, first = pair("left_"), pair("before_")
    both = [F.when(F.col("right_a").isNull(), one).otherwise(two) for one, two in zip(left, join(left, pair("right_")))]
    upper = halves.select("sequence", F.col("half").alias("at"), "length", both[0].alias("a"), both[1].alias("b"))
    upper = before_blocks(upper, join, (longest + 1) // 2).withColumnRenamed("at", "half")
    after = [F.when(F.col("half") == 0, one).otherwise(two) for one, two in zip(left, join(first, left))]
    sides = [
        F.struct((F.col("half") * 2 + place).alias("at"), before[0].alias("before_a"), before[1].alias("before_b"), there.alias("there"))
        for place, before, there in ((0, first, F.lit(True)), (1, after, F.col("right_a").isNotNull()))
    ]
    lower = halves.join(upper, ["sequence", "half"]).select("sequence", F.inline(F.array(*sides))).filter("there").drop("there")
    return alone.union(lower)


def before_each(rows: DataFrame, join: Callable[[Pair, Pair], Pair], longest: int) -> DataFrame:
    """Add before_a and before_b: what all earlier rows of the sequence join to, (0, 0) for the first.

    ``rows`` is as in ``before_blocks``, with a column size that passes through.
    The cuts end at blocks of ``BLOCK`` rows, which are joined one after the other.
    """
    block = F.floor(F.col("at") / BLOCK)
    blocks = rows.groupBy("sequence", block.alias("at")).agg(
        F.ceil(F.max("length") / BLOCK).alias("length"), F.sort_array(F.collect_list(F.struct("at", "a", "b", "size"))).alias("rows")
    )
    kind = "array<struct<at:long,a:long,b:long,size:long,before_a:long,before_b:long>>"

    def step(done: Column, row: Column) -> Column:
        a, b = join((done.a, done.b), (row.a, row.b))
        placed = F.struct(row.at.alias("at"), row.a.alias("a"), row.b.alias("b"), row["size"].alias("size"), done.a.alias("before_a"), done.b.alias("before_b"))
        return F.struct(a.alias("a"), b.alias("b"), F.concat(done.rows, F.array(placed)).alias("rows"))

    def walked(a: Column, b: Column) -> Column:
        return F.aggregate("rows", F.struct(a.alias("a"), b.alias("b"), F.array().cast(kind).alias("rows")), step)

    if longest <= BLOCK:
        zero = F.lit(0).cast("long")
        return blocks.select("sequence", F.inline(walked(zero, zero).rows))
    blocks = tables.stored(blocks, "blocks")
    zero = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    whole = F.aggregate("rows", zero, lambda done, row: F.struct(*(v.alias(n) for n, v in zip("ab", join((done.a, done.b), (row.a, row.b))))))
    named = blocks.select("sequence", "at", "length", whole.alias("whole")).select("sequence", "at", "length", "whole.a", "whole.b")
    before = before_blocks(named, join, -(-longest // BLOCK))
    return blocks.join(before, ["sequence", "at"]).select("sequence", F.inline(walked(*pair("before_")).rows))


def places(turns: DataFrame) -> DataFrame:
    """Every turn's place in its conversation, from 0, without gathering a conversation in one task.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn (null
    first), then role and text. Returns conv_id, at, turns (how many there are),
    a and b (hashes of role and text), size (bytes of text), and span, which
    tells apart the stretches of a conversation that lie in different tasks.
    Texts are left behind once sorted.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    a, b = hashed(F.col("role"), F.col("text"))
    ordered = turns.orderBy(*order).select(
        "conv_id", a.alias("a"), b.alias("b"), F.octet_length("text").cast("long").alias("size"),
        F.spark_partition_id().alias("span"), F.monotonically_increasing_id().alias("row"),
    )
    ordered = tables.stored(ordered, "turns")
    spans = ordered.groupBy("conv_id", "span").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "conv_id", "span", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("turns"),
    )
    placed = ordered.join(spans, ["conv_id", "span"])
    return placed.select("conv_id", (F.col("row") + F.col("shift")).alias("at"), "turns", "a", "b", "size", "span")


def trie(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix trie, and which node every prefix of every sequence is.

    ``turns`` has sequence, at (from 0 without gaps), length, a, b (what the turn
    is) and size; a sequence of n turns has n + 1 rows, the last one standing for
    its end (a and b 0, size null). Nodes: name and name2 (128 bits), sequence
    (the least that begins so), depth, members, children, leaves and saved (over the subtree, size times
    the members but one), and parent_sequence. Prefixes: sequence, at, name,
    name2 and last (whether the sequence ends there). No rows give no nodes.
    """
    longest = turns.agg(F.max("length")).first()[0] or 1
    named = before_each(turns, lambda left, right: hashed(*left, *right), longest).select(
        "sequence", "at", F.col("before_a").alias("name"), F.col("before_b").alias("name2"), "size", F.col("size").isNull().alias("last")
    )
    prefixes = tables.stored(named, "prefixes")
    nodes = prefixes.groupBy(*NAME).agg(
        F.min("sequence").alias("sequence"), F.max("at").alias("depth"), F.count(F.lit(1)).alias("members")
    )
    last = prefixes.select("sequence", (F.col("at") + 1).alias("depth"), F.col("name").alias("up"), F.col("name2").alias("up2"), "size")
    nodes = tables.stored(nodes.join(last, ["sequence", "depth"], "left"), "nodes")

    children = nodes.filter("depth > 0").groupBy(F.col("up").alias("name"), F.col("up2").alias("name2"))
    nodes = nodes.join(children.agg(F.count(F.lit(1)).alias("children")), NAME, "left").fillna(0, ["children"])
    own = nodes.select(
        "sequence", F.col("depth").alias("at"), (F.col("children") == 0).cast("long").alias("a"),
        ((F.col("members") - 1) * F.coalesce("size", F.lit(0))).alias("b"),
    )
    # A node's own share stands in the least sequence that has it, so every share is counted once.
    lengths = turns.select("sequence", "at", "length")
    shares = lengths.join(own, ["sequence", "at"], "left").fillna(0, ["a", "b"])
    shares = shares.withColumn("at", F.col("length") - 1 - F.col("at")).withColumn("size", F.col("length"))
    below = before_each(shares, summed, longest).select(
        "sequence", (F.col("size") - 1 - F.col("at")).alias("at"),
        (F.col("a") + F.col("before_a")).alias("leaves"), (F.col("b") + F.col("before_b")).alias("saved"),
    )
    totals = prefixes.join(below, ["sequence", "at"]).groupBy(*NAME).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    parents = nodes.select(F.col("name").alias("up"), F.col("name2").alias("up2"), F.col("sequence").alias("parent_sequence"))
    nodes = looked_up(nodes.join(totals, NAME), parents, ["up", "up2"])
    return nodes.drop("up", "up2", "size"), prefixes


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each name as comma-joined texts of at most ``CHUNK`` ids."""
    for batch in batches:
        name, name2, ids = (batch.column(i).to_pylist() for i in range(3))
        rows, start = [], 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or i - start == CHUNK or (name[i], name2[i]) != (name[start], name2[start]):
                rows.append((name[start], name2[start], ids[start], ",".join(map(str, ids[start:i]))))
                start = i
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*NAME, "first", "text"])


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each name's texts, read one after the other and never held together."""
    current, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, digest.hexdigest())], names=[*NAME, "ends_sha256"])

    for batch in batches:
        for *name, text in zip(*(batch.column(c).to_pylist() for c in (*NAME, "text"))):
            if name == current:
                digest.update(b",")
            else:
                if current is not None:
                    yield finished()
                current, digest = name, hashlib.sha256()
            digest.update(text.encode())
    if current is not None:
        yield finished()


def ends_digest(prefixes: DataFrame) -> DataFrame:
    """For each node at which sequences end, the SHA-256 of their ids, ascending and joined by commas."""
    ends = prefixes.filter("last").select(*NAME, "sequence")
    ends = ends.repartitionByRange(*NAME, "sequence").sortWithinPartitions(*NAME, "sequence")
    texts = ends.mapInArrow(joined_ids, "name long, name2 long, first long, text string")
    return texts.repartition(*NAME).sortWithinPartitions(*NAME, "first").mapInArrow(
        digests, "name long, name2 long, ends_sha256 string"
    )


def with_shared_openings(turns: DataFrame, family: int = 5, most: int = 9) -> DataFrame:
    """Conversations rebuilt so that those of a family begin alike, in the form that ``trie`` takes.

    Conversation c starts with the first h turns of conversation c - c % family,
    none if there is no such one, and goes on with its own turns after its first
    h, where h = crc32(c as text) % most.
    """
    placed = tables.stored(places(turns), "places")
    opening = F.crc32(F.col("conv_id").cast("string").cast("binary")) % most
    convs = placed.groupBy("conv_id").agg(F.max("turns").alias("turns"))
    heads = convs.select(F.col("conv_id").alias("head"), F.col("turns").alias("head_turns"))
    convs = convs.select("conv_id", "turns", opening.alias("h"), (F.col("conv_id") - F.col("conv_id") % family).alias("head"))
    convs = convs.join(heads, "head", "left").select(
        "conv_id", "head", "h", F.least("h", F.coalesce("head_turns", F.lit(0))).alias("borrowed"),
        F.greatest(F.col("turns") - F.col("h"), F.lit(0)).alias("own"),
    )
    convs = tables.stored(convs.withColumn("length", F.col("borrowed") + F.col("own") + 1), "conversations")
    # Only the first few turns of a conversation are lent, to the few others of its family.
    lent = placed.filter(F.col("at") < most - 1).withColumnRenamed("conv_id", "head").join(convs, "head").filter("at < h")
    # One row a stretch of each conversation, so that a long one meets its facts in many tasks.
    facts = placed.select("conv_id", "span").distinct().join(convs, "conv_id")
    own = placed.join(facts, ["conv_id", "span"]).filter("at >= h").withColumn("at", F.col("at") - F.col("h") + F.col("borrowed"))
    none = F.lit(0).cast("long")
    end = convs.select("conv_id", (F.col("length") - 1).alias("at"), "length", none.alias("a"), none.alias("b"), F.lit(None).cast("long").alias("size"))
    columns = ["conv_id", "at", "length", "a", "b", "size"]
    return lent.select(*columns).union(own.select(*columns)).union(end.select(*columns)).withColumnRenamed("conv_id", "sequence")


def shared_conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct opening of the rebuilt conversations: who shares it and how much text one copy would save.

    Null roles and texts are empty; turns with equal numbers are ordered by role
    and text; rows without conv_id are left out. An empty table gives no rows.
    """
    turns = tables.read(spark, folder, "conversations").filter("conv_id IS NOT NULL")
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").fillna("", ["role", "text"])
    nodes, prefixes = trie(tables.stored(with_shared_openings(turns), "rebuilt"))
    return nodes.join(ends_digest(prefixes), NAME, "left").select(
        F.col("sequence").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.col("parent_sequence").alias("parent_conv_id"), F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )
