"""Groups of things that links join directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.operators.sizing import shuffled
from roadwatch.session import kept


def _drawn(member: Column | str, draw: int) -> Column:
    """A member behind a number drawn for it; each ``draw`` orders members anew."""
    member = F.col(member) if isinstance(member, str) else member
    return F.struct(F.xxhash64(member, F.lit(draw)).alias("order"), member.alias("id"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``group``, the smallest member of its group, for every
    id in ``links``.

    ``links`` has two columns of ids that can be ordered; direction, repeats and
    links to itself do not matter.  In each round every member merges into the
    first of itself and its neighbours in a random order, and only links
    between merged members go on.  So the links left shrink by a constant share
    a round, also along chains, and the rounds together cost little more than
    the first.
    """
    a, b = links.columns
    # Both directions come from one pass over the links, which may be costly to find.
    both = kept(links.select(F.inline(F.array(*[F.struct(F.col(x).alias("member"), F.col(y).alias("other")) for x, y in ((a, b), (b, a))])))
                .distinct(), "links")
    merged: list[DataFrame] = []
    left = both.filter("member != other")
    while not left.isEmpty():
        draw = len(merged)
        into = kept(left.groupBy("member").agg(F.min(_drawn("other", draw)).alias("first")).select(
            "member", F.least("first", _drawn("member", draw))["id"].alias("into")), "merged")
        merged.append(into)
        half = left.join(shuffled(into), "member").select(F.col("into").alias("a"), F.col("other").alias("member"))
        left = kept(half.join(shuffled(into), "member").filter("a != into").select(
            F.col("a").alias("member"), F.col("into").alias("other")).distinct(), "links")

    # Back from the last round: where a member merged into ends up, it ends up too.
    ends = both.select("member", F.col("member").alias("end")).limit(0)
    for into in reversed(merged):
        later = ends.select(F.col("member").alias("into"), "end")
        ends = kept(into.join(shuffled(later), "into", "left").select("member", F.coalesce("end", "into").alias("end")), "ends")
    alone = both.select("member").distinct().join(shuffled(ends), "member", "left").select("member", F.coalesce("end", "member").alias("end"))
    smallest = alone.groupBy("end").agg(F.min("member").alias("group"))
    return kept(alone.join(shuffled(smallest), "end").select("member", "group"), "groups")
