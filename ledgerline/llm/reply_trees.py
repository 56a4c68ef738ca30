"""Chat training texts from trees of replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

START, HEADER_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
# Strings that chat templates use as control tokens, with any number of backslashes after the first character.
CONTROL = r"([<\[]){slash}(\\*)(\|\w+\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """A text in which no control string is left: each gets a backslash (one more) after its first character."""
    return F.regexp_replace(text, CONTROL.format(slash=""), r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, CONTROL.format(slash=r"\\"), "$1$2$3")


def ancestor_jumps(messages: DataFrame, name: str) -> list[DataFrame]:
    """What lies above every message, found by joining the messages with themselves.

    Table k has for each message (id): ``far``, the message 2^k replies above; the number
    (``steps``) and total score of the messages from it up to there; and, once the path ends, ``top``,
    its first message. Each round joins the table with itself and so doubles the reach. After the last
    round only messages whose parents form a circle still have a ``far``.
    """
    parents = messages.where("parent_id IS NOT NULL")
    known = parents.select("id", "parent_id").join(messages.select(F.col("id").alias("parent_id")), "parent_id", "left_semi")
    own = messages.select("id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("steps"))
    first = own.join(known.withColumnRenamed("parent_id", "far"), "id", "left")
    rounds = [stored(first.withColumn("top", F.when(F.col("far").isNull(), F.col("id"))), name)]
    reach, count = 1, rounds[0].count()
    while reach < count and not rounds[-1].where("far IS NOT NULL").isEmpty():
        now = rounds[-1]
        above = now.select(*[F.col(c).alias(f"up_{c}") for c in now.columns])
        moved = now.where("far IS NOT NULL").join(above, F.col("far") == F.col("up_id")).select(
            "id", (F.col("total") + F.col("up_total")).alias("total"), (F.col("steps") + F.col("up_steps")).alias("steps"),
            F.col("up_far").alias("far"), F.col("up_top").alias("top"),
        )
        rounds.append(stored(now.where("far IS NULL").select(*moved.columns).unionByName(moved), name))
        reach *= 2
    return rounds


def best_paths(messages: DataFrame, keep: int = 1, name: str = "reply_trees") -> DataFrame:
    """The ``keep`` best paths of each tree, from its first message to one without replies.

    A path ranks by the mean score of its messages, ties by the id of its last. Returns one row
    per path and message: root, leaf, rank (from 1), id and place (from 0).
    """
    jumps = ancestor_jumps(messages, name)
    answered = jumps[0].where("far IS NOT NULL").select(F.col("far").alias("id")).distinct()
    ends = jumps[-1].where("far IS NULL").join(answered, "id", "left_anti")
    order = Window.partitionBy("top").orderBy(F.desc(F.col("total") / F.col("steps")), "id")
    path = ends.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).select(
        F.col("top").alias("root"), F.col("id").alias("leaf"), "rank", "id", (F.col("steps") - 1).alias("place")
    )
    # From each message known so far, one jump leads to one more: the longest jumps come first, so none is met twice.
    for k in range(len(jumps) - 1, -1, -1):
        jump = jumps[k].where("far IS NOT NULL").select("id", "far")
        here = F.struct("id", "place")
        above = F.struct(F.col("far").alias("id"), (F.col("place") - 2**k).alias("place"))
        path = path.join(jump, "id", "left").select(
            "root", "leaf", "rank", F.inline(F.when(F.col("far").isNull(), F.array(here)).otherwise(F.array(here, above)))
        )
    return path


def format_replies(messages: DataFrame, keep: int = 1, name: str = "reply_trees") -> DataFrame:
    """Format the ``keep`` best paths of each tree of replies as one conversation each.

    ``messages`` has id, parent_id, role, text and score. A message whose parent is null or not in
    the table begins a tree. Null scores count as 0, null roles and texts as empty. Of messages with
    one id the least (by parent, role, text) counts; those without an id, and those whose parents
    form a circle, belong to no tree and are left out. Returns root, leaf, rank and
    ``segments``: the pieces of the formatted text in order, each with ``loss``, whether it is
    trained on, which the texts of assistants are. Control strings inside texts are escaped
    (see :func:`escaped`). A conversation is one row, and has to fit into one.
    """
    columns = ["parent_id", "role", "text", "score"]
    one = messages.where("id IS NOT NULL").groupBy("id").agg(F.min(F.struct(*columns)).alias("m")).select("id", "m.*")
    one = stored(one, name)
    path = best_paths(one, keep, name).join(one.select("id", "role", "text"), "id")
    empty = F.lit("")
    turns = path.groupBy("root", "leaf", "rank").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    ))).alias("turns"))

    def pieces(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(START), escaped(turn["role"]), F.lit(HEADER_END))
        return F.array(piece(head, F.lit(False)), piece(escaped(turn["text"]), turn["role"] == TRAINED_ROLE), piece(F.lit(END), F.lit(False)))

    return turns.select("root", "leaf", "rank", F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    parts = F.split(text, r"<\|im_(?:start|sep|end)\|>")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1, F.lit(3)), lambda i: F.struct(
        unescaped(F.get(parts, i)).alias("role"), unescaped(F.get(parts, i + 1)).alias("text")
    ))


def chat_documents(conversations: DataFrame, name: str = "chat_documents") -> DataFrame:
    """Format plain conversations, in which each turn answers the one before, and read them back.

    ``conversations`` has conv_id, turn, role and text; turns with one number go by role and text,
    nulls first, and repeated rows are turns of their own. Returns per conversation its
    turns and checksums of them and of all that is trained on, as read from the formatted text.
    """
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(before)
    placed = conversations.select("conv_id", "role", "text", place.alias("n"))
    messages = placed.select(
        F.struct("conv_id", "n").alias("id"), F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n"))).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )
    made = format_replies(messages, name=name).select(F.col("root.conv_id").alias("conv_id"), "segments", formatted_text(F.col("segments")).alias("text"))
    turns = F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    read = made.select("conv_id", turns.alias("turns"), trained.alias("trained"), F.length("text").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
