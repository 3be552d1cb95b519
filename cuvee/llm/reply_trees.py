"""Reply trees as training conversations.

Messages that answer each other form trees; every path from a root to a leaf is a
conversation.  Paths are found with self-joins that double the distance they look
up, so a thread of a thousand turns takes ten of them.  The same links, used from
the longest to the shortest, spread a chosen leaf over all messages of its path.
Only ids and scores take part; texts are joined once, to the paths that were chosen.

A formatted conversation is a list of pieces with a mark for those to train on::

    <turn>role
    text
    </turn>

``<turn>`` and ``</turn>`` inside a text get a backslash in front, and reading takes
it away again, so any text comes back as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.llm.common import stored

MARKS = "(</?turn>)"
OPEN = "<turn>"
CLOSE = "\n</turn>\n"


def _links(replies: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links of 1, 2, 4 ... steps up (``id``, ``up``), and every message's way to its root."""
    given = F.max(F.struct("score", "parent_id")).alias("given")
    nodes = stored(replies.select("id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")).groupBy("id").agg(given))
    parents = nodes.select(F.col("id").alias("up"))
    ways = stored(
        nodes.select("id", F.col("given.parent_id").alias("parent"), F.col("given.score").alias("total"))
        .join(parents, F.col("parent") == F.col("up"), "left")
        .select("id", "up", F.col("id").alias("root"), "total", F.lit(1).cast("long").alias("turns"))
    )
    links, finished, most = [], [], ways.count().bit_length()
    while True:
        finished.append(ways.where("up is null"))
        on_the_way = ways.where("up is not null")
        if len(links) > most or on_the_way.isEmpty():
            return links, reduce(DataFrame.unionByName, finished)
        links.append(on_the_way.select("id", "up"))
        above = reduce(DataFrame.unionByName, [*finished, on_the_way]).select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("root").alias("top"), F.col("total").alias("more"), F.col("turns").alias("steps")
        )
        # Only messages that have not reached their root are looked up again.
        ways = stored(
            on_the_way.join(above, "up").select(
                "id",
                F.col("next").alias("up"),
                F.col("top").alias("root"),
                (F.col("total") + F.col("more")).alias("total"),
                (F.col("turns") + F.col("steps")).alias("turns"),
            )
        )


def best_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's ``branches`` best root-to-leaf paths.

    ``replies`` has ``id``, ``parent_id`` and ``score``.  A path's score is the mean of
    its messages' scores, null counting as 0; ties go to the longer path, then to the
    smaller leaf id.  Returns ``root``, ``rank`` (from 1), ``leaf``, ``id`` and ``place``
    (0 for the root).  Ids may be of any type that sorts.  A message whose parent is
    null or unknown starts a tree.  Of rows with one id, the one with the highest
    score, then parent, counts.  Messages that answer each other in a circle have no
    root and are in no path.
    """
    links, ways = _links(replies)
    answered = replies.select(F.col("parent_id").alias("id")).where("id is not null").distinct()
    order = Window.partitionBy("root").orderBy(F.desc(F.col("total") / F.col("turns")), F.desc("turns"), "id")
    leaves = ways.join(answered, "id", "left_anti").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    path = ["root", "rank", "leaf"]
    found = stored(leaves.select("root", "rank", F.col("id").alias("leaf"), "id", (F.col("turns") - 1).alias("place")))
    for number in reversed(range(len(links))):
        above = found.join(links[number], "id").select(*path, F.col("up").alias("id"), (F.col("place") - (1 << number)).alias("place"))
        found = stored(found.unionByName(above))
    return found


def conversation_pieces(turns: Column, trained: str = "assistant") -> Column:
    """An array of turns (``role``, ``text``) as pieces (``text``, ``loss``); texts of the role ``trained`` carry the loss."""

    def pieces(turn: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        role = F.url_encode(turn["role"])
        safe = F.regexp_replace(turn["text"], MARKS, r"\\$1")
        no = F.lit(False)
        return F.array(piece(F.concat(F.lit(OPEN), role, F.lit("\n")), no), piece(safe, turn["role"] == trained), piece(F.lit(CLOSE), no))

    return F.flatten(F.transform(turns, pieces))


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + MARKS, "$1")


def formatted_text(pieces: Column) -> Column:
    """The conversation as one text."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def trained_texts(pieces: Column) -> Column:
    """The original texts under the loss mask, in order."""
    return F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: _unescaped(p["text"]))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted text was made of."""
    parts = F.filter(F.split(formatted, CLOSE), lambda p: p != "")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.url_decode(F.substring(head, len(OPEN) + 1, 1 << 30))
        return F.struct(role.alias("role"), _unescaped(F.substr(part, F.length(head) + 2)).alias("text"))

    return F.transform(parts, turn)


def format_conversations(messages: DataFrame, paths: DataFrame, trained: str = "assistant") -> DataFrame:
    """One row per path of :func:`best_paths`: ``root``, ``rank``, ``leaf`` and the ``pieces`` of its conversation.

    ``messages`` has ``id``, ``role`` and ``text``; nulls in the last two count as
    empty.  Rows with one id are all kept, in the order of role and text.
    """
    said = messages.select("id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns")
    rows = said.join(paths, "id").groupBy("root", "rank", "leaf").agg(turns)
    return rows.select("root", "rank", "leaf", conversation_pieces(F.col("turns"), trained).alias("pieces"))
