"""Conversations for training from trees of replies.

Every message names the one it answers. Self-joins that double their reach each time find
a message's ancestor 1, 2, 4, ... replies up; from these tables each leaf collects its
whole path to the root in as many steps again. Branches are ranked by the mean score of
their messages, and the chosen ones are written as one text each, with the spans that a
loss should cover. All of it is built-in Spark expressions.

Template: ``<|im_start|>`` role, newline, text, ``<|im_end|>``, newline. Inside roles and
texts a backslash goes between ``<`` and ``|``, and one more where backslashes stand there
already, so control strings occur only where a turn begins or ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylark.session import new_run_dir

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|newline|>"


def escape(text: Column) -> Column:
    """Text without control strings; ``unescape`` gives it back. Null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_line(role: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def branches(messages: DataFrame, folder: str) -> DataFrame:
    """Every path from a leaf to its root: ``tree``, ``leaf``, ``node`` and ``up``.

    ``messages`` has ``tree``, ``node`` and ``parent``; ``up`` counts replies from the leaf
    (0). A message whose parent is null or missing is a root. Replies that lead into a
    cycle have no root and give no path.
    """
    nodes = messages.select("tree", "node")
    parents = messages.select("tree", F.col("parent").alias("above"), "node")
    known = parents.join(nodes.withColumnRenamed("node", "above"), ["tree", "above"])
    steps = [_stored(known.select("tree", "node", "above"), f"{folder}/up-0")]
    most = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while 1 << (len(steps) - 1) < most and not steps[-1].isEmpty():
        far = steps[-1]
        near = far.select("tree", F.col("above").alias("node"), F.col("node").alias("from"))
        doubled = near.join(far, ["tree", "node"]).select("tree", F.col("from").alias("node"), "above")
        steps.append(_stored(doubled, f"{folder}/up-{len(steps)}"))

    answered = steps[0].select("tree", F.col("above").alias("node"))
    leaves = nodes.join(answered, ["tree", "node"], "left_anti")
    # An ancestor as many replies up as the tree has messages can only come from a cycle.
    endless = steps.pop()
    leaves = leaves.join(endless, ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))
    for step in reversed(range(len(steps))):
        more = paths.join(steps[step], ["tree", "node"]).select("tree", "leaf", "above", F.col("up") + (1 << step))
        paths = _stored(paths.union(more), f"{folder}/paths-{step}")
    return paths


def format_conversations(messages: DataFrame, best: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Write the ``best`` branches of every reply tree as one conversation each.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent``, ``role``,
    ``text`` and ``score``; further columns are ignored. A branch scores the mean of its
    messages, a null score counting 0; of equals, the one with the least leaf comes first.

    Returns ``tree``, ``leaf``, ``score``, ``n_turns``, ``formatted`` and ``loss_spans``,
    the start and end, in bytes of the UTF-8 text, of each text by ``trained_role``. Null
    roles and texts count as empty; rows without a tree id form one tree. An empty table
    gives no conversation. Intermediate tables lie below ``spark.checkpoint.dir``.
    """
    folder = new_run_dir(messages.sparkSession, "chat_format")
    # A struct equals another if both hold null, so rows without a tree id stay together.
    rows = messages.select(F.struct("tree").alias("tree"), "node", "parent", "role", "text", "score")
    paths = branches(rows.select("tree", "node", "parent"), folder)

    scores = paths.join(rows.select("tree", "node", "score"), ["tree", "node"])
    ranked = scores.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    order = Window.partitionBy("tree").orderBy(F.col("score").desc(), "leaf")
    chosen = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).drop("rank")

    turns = paths.join(chosen, ["tree", "leaf"]).join(rows.drop("score", "parent"), ["tree", "node"])
    head, body = _role_line(F.col("role")), escape(F.col("text"))
    pieces = turns.select(
        "tree", "leaf", "score", "up", head.alias("head"), body.alias("body"), (F.col("role") == trained_role).alias("trained")
    ).withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
    upward = Window.partitionBy("tree", "leaf").orderBy(F.col("up").desc())
    before = F.sum(F.octet_length("piece").cast("long")).over(upward) - F.octet_length("piece")
    start = before + F.octet_length("head")
    span = F.when(F.col("trained"), F.struct(start.alias("start"), (start + F.octet_length("body")).alias("end")))
    return (
        pieces.withColumn("span", span)
        .groupBy("tree", "leaf")
        .agg(
            F.first("score").alias("score"),
            F.count("*").alias("n_turns"),
            F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("place"), "piece"))).alias("pieces"),
            F.array_sort(F.collect_list("span")).alias("loss_spans"),
        )
        .select("tree.tree", "leaf", "score", "n_turns", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|im_start\|>")
    turns = F.slice(parts, 2, F.size(parts) - 1)

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(turn, F.length(role) + 2, F.length(turn) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def read_masked(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, one after another."""
    raw = formatted.cast("binary")
    return F.array_join(
        F.transform(spans, lambda at: unescape(F.substring(raw, (at.start + 1).cast("int"), (at.end - at.start).cast("int")).cast("string"))),
        "",
    )
