"""Reply trees to chat-formatted training texts.

Messages form trees through their parent ids. Iterative self-joins with
doubled jumps enumerate every root-to-leaf path in about log2(depth) rounds;
paths are ranked by score within their tree, and each chosen path becomes one
text with turn markers and a loss mask over the assistant's words.

Format: ``<|im_start|>role\\ntext<|im_end|>\\n`` per turn. A control string
inside a text gains one backslash after its ``<`` (``<|`` becomes ``<\\|``,
``<\\|`` becomes ``<\\\\|``), so no text can open or close a turn and reading
back removes exactly what writing added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.storage import settle

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Roles stand on the header line, so their line breaks are spelled out."""
    role = F.replace(role, F.lit("\\"), F.lit("\\\\"))
    return escape(F.replace(role, F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    role = F.replace(unescape(role), F.lit("\\\\"), F.lit("\u0000"))
    return F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\u0000"), F.lit("\\"))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """(leaf, node, up): every message on the way from each leaf to its root.

    ``messages`` has unique ``node`` ids and a ``parent`` that is null for a
    root. After round i each leaf knows its 2**i nearest ancestors and each
    node the ancestor 2**i steps up, so deep threads need few rounds. A parent
    that does not exist makes a root. Messages in a cycle have no leaf below
    a root and are left out.
    """
    nodes = messages.select("node", "parent")
    known = nodes.select(F.col("node").alias("parent"))
    jumps = settle(nodes.join(known, "parent", "left_semi").select("node", F.col("parent").alias("top")), "parents")
    paths = nodes.join(jumps.select(F.col("top").alias("node")), "node", "left_anti").select(
        F.col("node").alias("leaf"), "node", F.lit(0).alias("up")
    )
    limit = messages.count()
    step = 1
    while step <= limit and not jumps.isEmpty():
        higher = paths.join(jumps, "node").select("leaf", F.col("top").alias("node"), (F.col("up") + step).alias("up"))
        paths = settle(paths.unionByName(higher), f"paths{step}")
        far = jumps.alias("a").join(jumps.alias("b"), F.col("a.top") == F.col("b.node"))
        jumps = settle(far.select(F.col("a.node").alias("node"), F.col("b.top").alias("top")), f"jumps{step}")
        step *= 2
    return paths


def format_threads(messages: DataFrame, best: int | None = None) -> DataFrame:
    """(tree, leaf, branch_rank, formatted, loss_spans) of every chosen path.

    ``messages``: tree, node, parent, role, text and optionally score; null
    role or text counts as empty, null score as 0. Paths are ranked by mean
    score, ties to the smaller leaf id; ``best`` keeps that many per tree (all
    when None). ``loss_spans`` lists start and length, in code points, of each
    assistant text in ``formatted``.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)) if "score" in messages.columns else F.lit(0.0)
    said = messages.select(
        "tree", "node", score.alias("score"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    paths = root_to_leaf_paths(messages).join(said, "node")
    turn = F.struct(
        (-F.col("up")).alias("at"),
        F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
        (F.col("role") == "assistant").alias("learn"),
    )
    threads = paths.groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.avg("score").alias("score")
    )
    if best is not None:
        order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
        threads = threads.withColumn("branch_rank", F.row_number().over(order)).filter(F.col("branch_rank") <= best)
    tail = END + "\n"
    start = F.struct(F.lit(0).alias("n"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state, t):
        at = state["n"] + F.length(t["head"])
        span = F.array(F.struct(at.alias("start"), F.length(t["body"]).alias("length")))
        return F.struct(
            (at + F.length(t["body"]) + len(tail)).alias("n"),
            F.when(t["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return threads.select(
        "tree", "leaf", *(["branch_rank"] if best is not None else []),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "").alias("formatted"),
        F.aggregate("turns", start, add, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_threads(formatted: DataFrame) -> DataFrame:
    """Adds ``turns`` (role, text) and ``learned`` (texts under the loss mask),
    both read back from ``formatted`` alone."""
    parts = F.split(F.col("formatted"), r"<\|im_end\|>\n")
    parts = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(p):
        cut = F.locate("\n", p)
        return F.struct(
            _unescape_role(F.substring(p, F.lit(len(START) + 1), cut - len(START) - 1)).alias("role"),
            unescape(F.substring(p, cut + 1, F.length(p))).alias("text"),
        )

    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.withColumns({"turns": F.transform(parts, turn), "learned": learned})


def turns_as_tree(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Turn-numbered conversations as trees with one branch each.

    Rows follow their turn number, equal ones role and text; repeated rows stay.
    """
    order = Window.partitionBy("tree").orderBy(F.col(turn).asc_nulls_first(), "role", "text")
    placed = rows.select(F.col(conversation).alias("tree"), turn, "role", "text").withColumn("at", F.row_number().over(order))
    node = lambda at: F.struct(F.col("tree"), at.alias("at"))
    return placed.select(
        "tree", node(F.col("at")).alias("node"), F.when(F.col("at") > 1, node(F.col("at") - 1)).alias("parent"), "role", "text"
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format whole conversations, read the output back and describe it.

    One row per conversation: number of turns, SHA-256 over role, line feed,
    text and line feed of all turns, code points and SHA-256 of the learned
    texts, and the formatted length.
    """
    back = read_threads(settle(format_threads(turns_as_tree(rows)), "threads"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
