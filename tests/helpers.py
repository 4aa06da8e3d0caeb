import math


def _sort_key(row):
    # Floats sort by a coarse rounding; equality is checked with a tolerance.
    return tuple(
        (x is None, str(type(x)), f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row
    )


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        # Sums of doubles depend on the order they are added in.
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


class Rows(list):
    """Sorted rows that compare equal when every value matches, floats within a tolerance."""

    def __eq__(self, other):
        return len(self) == len(other) and all(
            len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(self, other)
        )


def rows(df):
    """Rows of a Spark DataFrame, sorted."""
    return Rows(sorted((tuple(r) for r in df.collect()), key=_sort_key))


def duck_rows(con, sql):
    return Rows(sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_sort_key))


def frame(spark, schema, data):
    return spark.createDataFrame(data, schema)
