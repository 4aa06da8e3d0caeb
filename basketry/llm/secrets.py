"""Credentials in texts, including weak parts that only count together.

Strong patterns report on their own. A short password, a bare 40-character key,
a user or client name or a service address says little alone; it is reported when
a complementary part stands near it, since together they open something.
Everything is regular expressions and joins in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Strong kinds: (name, pattern, group whose length counts, least length). A greedy run that may
#: be too short is matched whole first, so that what it covers isn't matched again.
STRONG = [
    ("assign", ASSIGNMENT, 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Weak parts: (name, role, pattern). Roles: who, what secret, where.
WEAK = [
    ("user", "who", r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""),
    ("key", "secret", r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    ("pass", "secret", r"""(?i:password|passwd|pwd|pass)["']?\x20*[:=]\x20*["']?[^\s"']{4,}"""),
    ("endpoint", "where", r"(?:https?|jdbc:[a-z]+|s3|ftp|ssh|postgres|mysql|mongodb|redis)://[A-Za-z0-9.:@/_-]{4,}"),
]
#: Code points between two parts that belong together.
REACH = 200
RUN = 1000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often lambdas within it use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(values: Column) -> Column:
    """0 and the running total of an array of lengths."""
    zero = F.array(F.lit(0).cast("int"))
    return F.aggregate(values, zero, lambda total, v: F.concat(total, F.array(F.element_at(total, -1) + v)))


def _offsets(lengths: Column) -> Column:
    """0 and the running total, taken over stretches of ``RUN`` lengths and then over the stretches.

    Appending copies an array, so this keeps the work small where one text has very many matches.
    """

    def shifted(stretches: Column, bases: Column) -> Column:
        moved = F.transform(stretches, lambda s, i: F.transform(F.slice(s, 2, F.size(s)), lambda v: v + F.element_at(bases, i + 1)))
        return F.concat(F.array(F.lit(0).cast("int")), F.flatten(moved))

    starts = F.sequence(F.lit(0), F.floor(F.size(lengths) / RUN).cast("int"))
    stretches = F.transform(starts, lambda i: _running(F.slice(lengths, i * RUN + 1, RUN)))
    return _let(stretches, lambda s: _let(_running(F.transform(s, lambda v: F.element_at(v, -1))), lambda bases: shifted(s, bases)))


def _matches(text: Column, kind: str, role: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of a pattern as structs, in code points.

    The texts between matches and the matches themselves alternate, so their
    lengths give every position.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    read = F.struct(
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps"),
        F.transform(hits, F.length).alias("hits"),
        F.transform(sizes, F.length).alias("sizes"),
    )

    def spans(found: Column, ends: Column) -> Column:
        return F.transform(
            found["sizes"],
            lambda size, i: F.struct(
                F.element_at(ends, 2 * i + 2).alias("start"),
                F.lit(kind).alias("kind"),
                F.element_at(ends, 2 * i + 3).alias("end"),
                F.lit(role).alias("role"),
                size.alias("size"),
            ),
        )

    def placed(found: Column) -> Column:
        pairs = F.flatten(F.transform(found["hits"], lambda h, i: F.array(F.element_at(found["gaps"], i + 1), h)))
        return _let(pairs, lambda lengths: _let(_offsets(lengths), lambda ends: spans(found, ends)))

    none = F.array().cast("array<struct<start:int,kind:string,end:int,role:string,size:int>>")
    return F.when(text.rlike(pattern), F.filter(_let(read, placed), lambda s: s["size"] >= least)).otherwise(none)


def text_key(text: str = "text") -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def find(docs: DataFrame, text: str = "text", reach: int = REACH) -> DataFrame:
    """Secrets of each distinct text that has any: text_key and spans.

    ``spans`` is an array of (start, kind, end, strong), in code points with the
    end exclusive, ordered by start and then by the order of the patterns. Null
    and empty texts have none. Weak parts are linked by an interval join on
    stretches of each text, so a long text is compared only near by.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    strong = [_matches(value, kind, "secret" if kind != "access" else "who", *rest) for kind, *rest in STRONG]
    weak = [_matches(value, *rest) for rest in WEAK]
    found = docs.select(text_key(text).alias("text_key"), F.concat(*strong).alias("strong"), F.concat(*weak).alias("weak"))
    found = tables.stored(found.filter(F.size("strong") + F.size("weak") > 0), "secret-parts").dropDuplicates(["text_key"])

    parts = found.select("text_key", F.explode(F.concat("strong", "weak")).alias("part"))
    near = F.sequence(F.floor((F.col("part.start") - reach) / reach), F.floor((F.col("part.end") + reach) / reach))
    left = found.filter(F.size("weak") > 0).select("text_key", F.explode("weak").alias("part"))
    left = left.select("text_key", F.col("part").alias("own"), F.explode(near).alias("stretch"))
    # A long part counts in every stretch it covers, so that it also meets what stands near its end.
    over = F.sequence(F.floor(F.col("part.start") / reach), F.floor(F.col("part.end") / reach))
    right = parts.select("text_key", F.col("part").alias("other"), F.explode(over).alias("stretch"))
    linked = (
        left.join(right, ["text_key", "stretch"])
        .filter(
            "own.role != other.role and 'secret' in (own.role, other.role)"
            f" and other.start < own.end + {reach} and own.start < other.end + {reach}"
        )
        .groupBy("text_key")
        .agg(F.collect_set("own").alias("linked"))
    )
    order = {kind: i for i, (kind, *_) in enumerate(STRONG + WEAK)}
    ranks = F.create_map(*[F.lit(v) for item in order.items() for v in item])
    both = F.concat("strong", F.coalesce("linked", F.slice("strong", 1, 0)))
    ordered = F.array_sort(
        F.transform(both, lambda s: F.struct(s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    )
    spans = F.transform(ordered, lambda s: F.struct(s["start"], s["kind"], s["end"], (s["rank"] < len(STRONG)).alias("strong")))
    return found.join(linked, "text_key", "left").select("text_key", spans.alias("spans")).filter(F.size("spans") > 0)


def masked(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Documents with every secret span replaced by ``mask``; texts without any stay as they are."""
    found = find(docs, text)
    # Overlapping spans count as one: each step starts where the last one stopped.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    value = F.col(text)

    def step(state: Column, span: Column) -> Column:
        before = F.substr(value, state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        kept = F.when(span["start"] < state["at"], state["kept"]).otherwise(F.concat(state["kept"], F.array(before, F.lit(mask))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), kept.alias("kept"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["kept"], ""), F.substr(value, state["at"] + 1))

    key = "_text_key"
    joined = docs.withColumn(key, text_key(text)).join(found.select(F.col("text_key").alias(key), F.col("spans").alias("_spans")), key, "left")
    changed = F.when(F.col("_spans").isNotNull(), F.aggregate("_spans", start, step, finish)).otherwise(value)
    return joined.withColumn(text, changed).select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in each document."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    rows = docs.select("doc_id", text_key().alias("text_key")).join(find(docs), "text_key", "left")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strong = F.filter("spans", lambda s: s["strong"])
    kinds = F.transform(strong, lambda s: s["kind"])
    counts = [
        F.coalesce(F.size(kinds) - F.size(F.array_remove(kinds, kind)), F.lit(0)).cast("long").alias(f"n_{kind}")
        for kind, *_ in STRONG
    ]
    return rows.select(
        "doc_id",
        *counts,
        F.sha2(F.coalesce(listed(strong), F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(listed(F.col("spans")), F.lit("")).alias("spans"),
    )
