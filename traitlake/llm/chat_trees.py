"""Conversations for training, formatted from reply trees.

Messages point to the message they answer. Self-joins climb from every leaf
to its root, each join doubling the distance covered; the branches of a tree
are ranked by score and each chosen path becomes one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from traitlake.sources import storage

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
#: Strings that common chat templates give a meaning. In a text, a backslash after their first character disarms them.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(re.escape(START) + r"(.*?)" + re.escape(MIDDLE) + r"(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """The text with no control string in it; :func:`unescape` gives it back exactly."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """A turn in the template, and where its text begins and ends there. A role stays on one line."""
    name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    head = START + name + MIDDLE
    body = escape(text or "")
    return head + body + END, len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    line = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(line(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def root_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, up) for each message without replies and every message above it, ``up`` steps away.

    ``messages`` has tree, node and parent; node is unique in its tree. A
    parent that doesn't exist makes its reply a root. Messages on or below a
    circle of replies have no root: each becomes a conversation of its own.
    """
    storage.shared_root(messages.sparkSession)
    nodes = messages.select("tree", "node", "parent")
    parents = nodes.select("tree", F.col("node").alias("parent")).distinct()
    links = nodes.join(parents, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("above")).checkpoint()
    longest = nodes.count()
    climbed, jump, reach = [links], links, 1
    while not jump.isEmpty():
        if reach > longest:
            endless = jump.select("tree", "node", F.lit(True).alias("endless"))
            cut = nodes.join(endless, ["tree", "node"], "left").select(
                "tree", "node", F.when(F.col("endless").isNull(), F.col("parent")).alias("parent")
            )
            return root_paths(cut.checkpoint())
        onward = jump.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        jump = jump.join(onward, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")).checkpoint()
        climbed.append(jump)
        reach *= 2
    answered = links.select("tree", F.col("above").alias("node")).distinct()
    paths = nodes.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    for step, jump in enumerate(climbed[:-1]):
        higher = paths.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), (F.col("up") + (1 << step)).alias("up"))
        paths = paths.union(higher).checkpoint()
    return paths


def format_paths(messages: DataFrame, best: int = 1, score: Column | None = None, part_chars: int = 4_000_000) -> DataFrame:
    """One row per chosen path: tree, leaf, part, formatted and assistant (where the assistant's texts begin and end).

    ``messages`` has tree, node, parent, role and text. Of each tree the
    ``best`` branches with the highest mean ``score`` are formatted, ties going
    to the smaller leaf; by default every message scores the same. NULL texts
    and roles are empty. A conversation longer than ``part_chars`` goes on in
    further parts, cut between turns, so no task holds more than a part.
    """
    scored = messages.withColumn("score", F.lit(0.0) if score is None else score)
    paths = root_paths(messages)
    branches = paths.join(scored.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = W.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = branches.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best).select("tree", "leaf")
    turns = (
        paths.join(chosen, ["tree", "leaf"])
        .join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
        .select("tree", "leaf", "up", "role", "text")
        .repartition("tree", "leaf")
        .sortWithinPartitions("tree", "leaf", F.desc("up"))
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, part, pieces, spans, size = None, 0, [], [], 0

        def row() -> pd.DataFrame:
            return pd.DataFrame({"tree": [path[0]], "leaf": [path[1]], "part": [part], "formatted": ["".join(pieces)], "assistant": [spans]})

        for batch in batches:
            for tree, leaf, role, text in zip(batch["tree"], batch["leaf"], batch["role"], batch["text"]):
                if path is not None and (path != (tree, leaf) or size > part_chars):
                    yield row()
                    part = part + 1 if path == (tree, leaf) else 0
                    pieces, spans, size = [], [], 0
                path = (tree, leaf)
                piece, begin, end = format_turn(role, text)
                if role == "assistant":
                    spans.append([size + begin, size + end])
                pieces.append(piece)
                size += len(piece)
        if path is not None:
            yield row()

    kinds = {c: turns.schema[c].dataType.simpleString() for c in ("tree", "leaf")}
    return turns.mapInPandas(write, f"tree {kinds['tree']}, leaf {kinds['leaf']}, part int, formatted string, assistant array<array<int>>")


def from_turns(turns: DataFrame) -> DataFrame:
    """Messages for :func:`format_paths` from plain conversations (conv_id, turn, role, text), each turn answering the one before.

    Turns come in order, a NULL turn first; rows that share a turn follow each
    other by role and text. Rows without a conv_id form one conversation, of
    the lowest number there is.
    """
    order = W.partitionBy("tree").orderBy("turn", "role", "text")
    rows = turns.select(F.coalesce("conv_id", F.lit(-(1 << 63))).alias("tree"), "turn", "role", "text")
    return rows.withColumn("node", F.row_number().over(order).cast("long")).select("tree", "node", (F.col("node") - 1).alias("parent"), "role", "text")


def digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations say when read back, one row per path: tree and

    n_turns, turns_sha256 (over role, line feed, text, line feed for each
    turn), loss_chars and loss_sha256 (the assistant's texts as marked) and
    formatted_chars. Parts are read one after another.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, state = None, None

        def row() -> pd.DataFrame:
            n_turns, turns, loss_chars, loss, chars = state
            return pd.DataFrame({
                "tree": [path[0]], "n_turns": [n_turns], "turns_sha256": [turns.hexdigest()],
                "loss_chars": [loss_chars], "loss_sha256": [loss.hexdigest()], "formatted_chars": [chars],
            })

        for batch in batches:
            for tree, leaf, formatted, assistant in zip(batch["tree"], batch["leaf"], batch["formatted"], batch["assistant"]):
                if path != (tree, leaf):
                    if path is not None:
                        yield row()
                    path, state = (tree, leaf), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                for begin, end in assistant:
                    text = unescape(formatted[begin:end])
                    state[2] += len(text)
                    state[3].update(text.encode("utf-8", "surrogatepass"))
                state[4] += len(formatted)
        if path is not None:
            yield row()

    kind = conversations.schema["tree"].dataType.simpleString()
    parts = conversations.repartition("tree", "leaf").sortWithinPartitions("tree", "leaf", "part")
    return parts.mapInPandas(
        read, f"tree {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
