"""One loop for any vertex program: vertices send messages along edges, merge what they receive and update their state.

A program is three Spark expressions, so every round is one join and one aggregate that Spark plans and combines before
the shuffle; a vertex with very many links is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qoscube.session import checkpoint_root


def run_program(states: DataFrame, edges: DataFrame, send: Column, merge: Column, update: Column,
                per: Sequence[str] = (), rounds: int | None = None) -> DataFrame:
    """Run a vertex program and return the final ``states``.

    ``states`` has ``id`` and ``state``, one row per vertex that has a state at the start; ``edges`` has ``src``, ``dst``
    and any attributes. ``per`` names further columns of ``states`` that tell apart independent runs over the same
    edges, such as the vertex where each began. Neither ids nor those columns may be null.

    ``send`` is what an edge carries, over the sender's ``state`` and the edge's columns; null sends nothing. ``merge``
    aggregates the column ``message`` of all messages to a vertex. ``update`` is the new state, over ``state`` (null for
    a vertex first reached now) and the merged ``message`` (null if none came).

    Without ``rounds`` only vertices whose state changed send, and the loop ends once none did. With ``rounds`` all
    vertices send in each of that many rounds. States are stored after every round, so lost executors cost one round.
    """
    checkpoint_root(states.sparkSession)
    key = [*per, "id"]
    edges = edges.checkpoint()
    now = states.select(*key, "state", F.lit(True).alias("sends")).checkpoint()
    done = 0
    while done != rounds and not now.filter("sends").isEmpty():
        messages = (now.filter("sends").join(edges, F.col("id") == F.col("src"))
                    .select(*per, F.col("dst").alias("id"), send.alias("message")).filter(F.col("message").isNotNull())
                    .groupBy(*key).agg(merge.alias("message")))
        updated = now.drop("sends").join(messages, key, "full").select(*key, "state", update.alias("updated"))
        changed = F.lit(True) if rounds is not None else ~F.col("updated").eqNullSafe(F.col("state"))
        now = updated.select(*key, F.col("updated").alias("state"), changed.alias("sends")).checkpoint()
        done += 1
    return now.drop("sends")
