"""Chat training texts from reply trees: the best branches, each written out as one conversation.

Messages answer other messages, so a tree of them holds many conversations with a common beginning. Paths are
found by self-joins that double the distance they look back in each round, so their number grows with
the logarithm of the longest conversation.

A message is written as ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``, and another line feed. ``<|``
inside a role or text gets a backslash in between, one more than there is already; so no text can end its
turn, and every text can be read back as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.llm.columns import whole_text
from tunestack.session import materialize

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
ESCAPED = re.compile(r"<\\(\\*)\|")
#: A conversation's text is cut between turns into segments of about this many characters, most into one.
SEGMENT_CHARS = 4 << 20
SEGMENTS = "path long, segment int, last boolean, text string, loss array<struct<start:int,end:int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def chain_turns(rows: DataFrame) -> DataFrame:
    """Nodes (tree, node, parent) of conversations stored as rows (conv_id, turn, role, text), each turn answering the one before.

    Rows are numbered over all conversations in the order of conv_id, turn, role and text, nulls first; ``key``
    finds a row's node again. Repeated rows share a node. Only keys and hashes are moved, and a long conversation is
    spread over tasks like any other rows.
    """
    keys = rows.select(F.col("conv_id").alias("tree"), turn_key(rows).alias("key")).distinct()
    ordered = materialize(keys.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key").withColumn(
        "at", F.monotonically_increasing_id()), "turns")
    # Ids grow by one within a task and leap between tasks, by as much as the task before has left of its range.
    task = F.shiftright("at", 33)
    sizes = ordered.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("task", before.alias("start"))  # one row for each task
    nodes = ordered.join(starts, task == F.col("task")).select(
        "tree", "key", (F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).alias("node"))
    previous = nodes.select(F.col("tree").alias("same"), F.col("node").alias("parent"))
    return nodes.join(previous, (F.col("parent") == F.col("node") - 1) & (F.col("same") == F.col("tree")), "left").drop("same")


def turn_key(rows: DataFrame) -> Column:
    """A struct that orders the rows of a conversation."""
    return F.struct(rows["turn"].isNotNull().alias("known"), F.coalesce(rows["turn"].cast("long"), F.lit(0)).alias("turn"),
                    F.coalesce(rows["role"], F.lit("")).alias("role"), F.substring(whole_text(rows), 1, 64).alias("begin"),
                    F.xxhash64(rows["role"], rows["text"]).alias("hash"))


def best_paths(nodes: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of each tree by total score, as (tree, path, rank, node, depth) for each message on them.

    ``nodes`` has tree, node (unique), parent and, if wanted, score. A path is named by its leaf; equal scores go
    to the smaller one. A parent that isn't in the table makes a message a root. Raises ValueError when messages
    answer each other in a circle.
    """
    score = F.coalesce(F.col("score"), F.lit(0.0)) if "score" in nodes.columns else F.lit(0.0)
    links = nodes.select("node", "parent", score.cast("double").alias("total"))
    known = links.select(F.col("node").alias("parent")).withColumn("found", F.lit(True))
    # Roots are done; of any other message ``up`` is where its search has got to, ``steps`` behind it.
    start = links.join(known, "parent", "left").select(
        "node", F.when(F.col("found"), F.col("parent")).alias("up"), F.lit(1).alias("steps"), "total")
    state = materialize(start, "links")
    done, active, jumps = [state.filter("up is null")], state.filter("up is not null"), []
    waiting = active.count()
    while waiting:
        jumps.append(active.select("node", "up"))
        reached = active
        for rows in done:
            reached = reached.unionByName(rows)
        reached = reached.select(*[F.col(c).alias(f"r_{c}") for c in ("node", "up", "steps", "total")])
        state = materialize(active.join(reached, F.col("up") == F.col("r_node")).select(
            "node", F.col("r_up").alias("up"), (F.col("steps") + F.col("r_steps")).alias("steps"),
            (F.col("total") + F.col("r_total")).alias("total")), "links")
        done.append(state.filter("up is null"))
        active = state.filter("up is not null")
        left = active.count()
        if left == waiting:
            raise ValueError("messages answer each other in a circle")
        waiting = left
    depths = done[0]
    for rows in done[1:]:
        depths = depths.unionByName(rows)
    parents = nodes.select(F.col("parent").alias("node")).filter("node is not null").distinct()
    leaves = nodes.select("tree", "node").join(parents, "node", "left_anti").join(depths, "node")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "node"))
    paths = leaves.withColumn("rank", rank).filter(F.col("rank") <= best).select("tree", F.col("node").alias("path"), "rank", "node")
    # The farthest jumps come first: only long paths have those, and a path is filled in as the jumps get shorter.
    for jump in reversed(jumps):
        paths = paths.join(jump, "node", "left").select(
            "tree", "path", "rank", F.explode(F.when(F.col("up").isNull(), F.array("node")).otherwise(F.array("node", "up"))).alias("node"))
    return paths.join(depths.select("node", F.col("steps").alias("depth")), "node").select("tree", "path", "rank", "node", "depth")


def format_paths(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Conversations from messages (path, depth, role, text), each in one task, message by message.

    Returns rows (path, segment, last, text, loss): a conversation is the texts of its segments one after another, and ``loss``
    has the places (code points of the segment's text) that a model should learn to write, those of
    ``learn_from``. Messages of the same depth follow each other by role and text. A null role or text counts as empty.
    """
    def write(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, segment, pieces, loss, size, out = None, 0, [], [], 0, []

        def close(last: bool) -> None:
            out.append({"path": path, "segment": segment, "last": last, "text": "".join(pieces), "loss": loss})

        for table in tables:
            for new, role, text in zip(*(table[c].to_pylist() for c in ("path", "role", "text"))):
                if path is not None and (new != path or size >= SEGMENT_CHARS):
                    close(new != path)
                    segment, pieces, loss, size = segment + 1 if new == path else 0, [], [], 0
                path = new
                begin = size + len(START) + len(role) + 1
                if role == learn_from:
                    loss.append({"start": begin, "end": begin + len(text)})
                pieces.append(f"{START}{role}\n{text}{END}\n")
                size += len(pieces[-1])
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if path is not None:
            close(True)
            yield pa.RecordBatch.from_pylist(out, schema)

    place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("path", pa.int64()), ("segment", pa.int32()), ("last", pa.bool_()), ("text", pa.string()), ("loss", pa.list_(place))])
    role = F.replace(escape(F.coalesce(messages["role"], F.lit(""))), F.lit("\n"), F.lit(LINE))
    rows = messages.select("path", "depth", role.alias("role"), escape(whole_text(messages)).alias("text"))
    return rows.repartition("path").sortWithinPartitions("path", "depth", "role", "text").mapInArrow(write, SEGMENTS)


def format_conversations(rows: DataFrame) -> DataFrame:
    """Conversations stored as rows (conv_id, turn, role, text), formatted as chat training texts.

    Each turn answers the one before it, so a conversation is a tree with one path. Returns the segments of
    :func:`format_paths` with their conv_id, as written to the shared checkpoint folder. All rows are kept,
    repeated ones too; turns with the same number follow each other by role and text, those without one come
    first; a null role or text counts as empty; an empty table gives an empty result; other columns are not read.
    """
    nodes = materialize(chain_turns(rows), "turn-nodes")
    paths = best_paths(nodes).join(nodes.select("node", "key"), "node").select(F.col("tree").alias("conv_id"), "key", "path", "depth")
    messages = rows.select("conv_id", turn_key(rows).alias("key"), "role", "text").join(paths, ["conv_id", "key"])
    # One path for each conversation, so its id can stand for the path.
    formatted = format_paths(messages.select(F.col("conv_id").alias("path"), "depth", "role", "text"))
    return materialize(formatted.withColumnRenamed("path", "conv_id"), "conversations")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    return [(unescape(role.replace(LINE, "\n")), unescape(said)) for role, said in TURN.findall(text)]


def describe_conversations(segments: DataFrame) -> DataFrame:
    """What formatted conversations (conv_id and the columns of :func:`format_paths`) hold, read from their texts.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each turn), loss_chars and
    loss_sha256 (everything to learn from) and formatted_chars.
    """
    def read(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
        for table in tables:
            rows = []
            for conv_id, last, text, places in zip(*(table[c].to_pylist() for c in ("conv_id", "last", "text", "loss"))):
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for place in places:
                    said = unescape(text[place["start"]:place["end"]])
                    loss.update(said.encode())
                    counts[1] += len(said)
                counts[2] += len(text)
                if last:
                    rows.append((conv_id, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))
                    turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [column.split()[0] for column in schema.split(", ")]
    whole = segments.filter("segment = 0 and last")
    cut = segments.filter("segment > 0 or not last").repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return whole.mapInArrow(read, schema).unionByName(cut.mapInArrow(read, schema))
