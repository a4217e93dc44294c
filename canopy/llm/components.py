"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id, as ``(id, component)``.

    ``links`` holds pairs of ids in its first two columns, in any order and
    with repeats; ids that link with nothing but themselves aren't returned.

    In each round every id takes the smallest id among itself and its
    neighbours, and then what that id took.  Links are renamed accordingly
    and those inside one group vanish, so the graph shrinks until no link is
    left.  All steps are minima and equi-joins: the links of an id that has
    very many of them are never gathered in one task.
    """
    a, b = links.columns[:2]

    def tidy(df: DataFrame) -> DataFrame:
        return cut_lineage(
            df.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
        )

    left = tidy(links.select(F.col(a).alias("a"), F.col(b).alias("b")))
    found = left.selectExpr("a AS id", "a AS component").limit(0)
    first = True
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        hook = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).selectExpr("id", "least(id, b) AS to")
        step = cut_lineage(
            hook.join(hook.selectExpr("id AS to", "to AS component"), "to").select("id", "component"), "hooks"
        )
        if first:
            found, first = step, False
        else:
            later = step.selectExpr("id AS component", "component AS next")
            found = cut_lineage(
                found.join(later, "component", "left").selectExpr("id", "coalesce(next, component) AS component"), "components"
            )
        left = tidy(
            left.join(step.selectExpr("id AS a", "component AS na"), "a")
            .join(step.selectExpr("id AS b", "component AS nb"), "b")
            .selectExpr("na AS a", "nb AS b")
        )
    return found
