"""Connected components of a table of links, by contracting the graph until no link is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.workspace import stored


def rank(turn: int, column: str) -> Column:
    """The place of an id in the order drawn for a turn."""
    return F.xxhash64(F.lit(turn), F.col(column))


def distinct_links(links: DataFrame) -> DataFrame:
    """Each link between two different ids once, with the smaller id as a."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def contraction(links: DataFrame, turn: int) -> DataFrame:
    """Where each linked id moves: to the first of itself and its neighbours, and on to where that moves.

    Returns id and to. Ids that move together are connected; ``links`` are distinct.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min(F.struct(rank(turn, "b").alias("rank"), F.col("b").alias("id"))).alias("first"))
    stays = rank(turn, "a") < F.col("first.rank")
    moves = first.select(F.col("a").alias("id"), F.when(stays, F.col("a")).otherwise(F.col("first.id")).alias("near"))
    return moves.join(moves.select(F.col("id").alias("near"), F.col("near").alias("to")), "near").select("id", "to")


def moved_links(links: DataFrame, places: DataFrame) -> DataFrame:
    """The links between the places (columns id and to) of linked ids."""
    end = lambda name: places.select(F.col("id").alias(name), F.col("to").alias(f"to_{name}"))
    moved = links.join(end("a"), "a").join(end("b"), "b")
    return distinct_links(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked id the smallest id that its links reach.

    ``links`` has long columns a and b; self-links, nulls and repeats are ignored. Returns one row
    (id, component) for each id with a link to another one. Each round leaves a fraction of the ids,
    so the number of rounds grows with the logarithm of the input. Each round is written to the
    shared folder.
    """
    links = stored(distinct_links(links), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        moves.append(stored(contraction(links, len(moves)), "moves"))
        links = stored(moved_links(links, moves[-1]), "links")
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    places = moves[0].select("id", F.col("to").alias("place"))
    for later in moves[1:]:
        places = places.join(later.withColumnRenamed("id", "place"), "place", "left").select(
            "id", F.coalesce("to", "place").alias("place")
        )
    places = stored(places, "places")
    smallest = places.groupBy("place").agg(F.min("id").alias("component"))
    return places.join(smallest, "place").select("id", "component")
