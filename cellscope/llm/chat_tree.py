"""Chat formatting as prefix trees.

Conversations that begin with the same turns share those turns' tokens. Every
distinct run of first turns is one node; a tree's nodes are laid out depth
first in one token stream. Each node carries the position id of its first
token, as if its conversation stood alone, and the stream intervals of its
ancestors, which its tokens may attend to besides the earlier ones of the node.

A turn is written as ``### role:``, a line break, the text and ``</turn>``. Backslashes
and these control strings inside a role or text are escaped by a backslash,
so reading back is exact. The vocabulary's own control strings are encoded as
ordinary text, so no text can end a sequence or act as another control token.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cellscope.llm import tokens
from cellscope.llm.storage import Workspace

START, AFTER_ROLE, END = "### ", ":\n", "</turn>\n"
TRAINED_ROLE = "assistant"
_CONTROL = re.compile(r"\\|###|</turn>|:(?=\n)")
# Bytes of each ancestor's key in a node's path, which sorts nodes depth first.
KEY_BYTES = 16


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def _path_rows(batches):
    """One row per turn: the path of keys down to it. A key digests all turns so far."""
    for batch in batches:
        rows = []
        for key, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            digest, path = blake2b(digest_size=KEY_BYTES), b""
            for depth, turn in enumerate(turns):
                for part in (turn["role"], turn["text"]):
                    data = part.encode()
                    digest.update(len(data).to_bytes(8) + data)
                path += digest.digest()
                rows.append((key, depth, path, turn["role"], turn["text"]))
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.string(), pa.string()))],
            ["conv_id", "depth", "path", "role", "text"])


def _token_rows(vocabulary: str):
    def run(batches):
        encoding = tokens.load(vocabulary)
        for batch in batches:
            rows = []
            for path, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                head, body, end = map(encoding.encode_ordinary, (START + escape(role) + AFTER_ROLE, escape(text), END))
                trained = len(body) if role == TRAINED_ROLE else 0
                rows.append((path, np.array(head + body + end, "<u4").tobytes(), len(head) + len(body) + len(end),
                             len(head), len(head) + trained))
            types = (pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                                             ["path", "ids", "n_tokens", "loss_from", "loss_to"])
    return run


def _stream_starts(work: Workspace, nodes: DataFrame) -> DataFrame:
    """Each node's first token in the stream of its tree, by a prefix sum over range partitions.

    Nodes are sorted by path once; each sorted part then needs only the sum of the parts before it.
    """
    parts = nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = work.save(nodes.select("path", "n_tokens").repartitionByRange(int(parts), "path")
                        .withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = ordered.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    at = (ordered.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(bases, "part")
          .select("path", "n_tokens", (F.col("base") + F.col("inside")).alias("at"), F.substring("path", 1, KEY_BYTES).alias("tree")))
    roots = at.where(F.length("path") == KEY_BYTES).select("tree", F.col("at").alias("root_at"))
    return at.join(roots, "tree").select("path", "tree", "n_tokens", (F.col("at") - F.col("root_at")).alias("start"))


def format_conversations(turns: DataFrame, vocabulary: str) -> tuple[DataFrame, DataFrame]:
    """Prefix-tree nodes of all conversations, and the nodes of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows of one
    conversation are ordered by turn, then role and text; repeated rows stay
    separate turns, and NULL roles and texts are empty. Nodes have ``path``,
    ``tree``, ``start`` (first token in the tree's stream), ``position`` (its
    position id), ``ids``, ``loss_from`` and ``loss_to`` (tokens of the node to
    train on) and ``attends``, its ancestors' stream intervals from the root
    down. The second table has ``conv_id``, ``depth`` and ``path``.
    """
    work = Workspace(turns.sparkSession, "chat-trees")
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    members = work.save(turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text"))))
                                                     .alias("turns"))
                        .mapInArrow(_path_rows, "conv_id long, depth int, path binary, role string, text string"))
    nodes = work.save(members.groupBy("path").agg(F.first("role").alias("role"), F.first("text").alias("text"))
                      .mapInArrow(_token_rows(vocabulary),
                                  "path binary, ids binary, n_tokens long, loss_from long, loss_to long"))
    starts = work.save(_stream_starts(work, nodes))
    levels = F.sequence(F.lit(1), (F.length("path") / KEY_BYTES).cast("int") - 1)
    deeper = (starts.where(F.length("path") > KEY_BYTES).select("path", F.explode(levels).alias("level"))
              .withColumn("ancestor", F.expr(f"substring(path, 1, level * {KEY_BYTES})")))
    above = starts.select(F.col("path").alias("ancestor"), "start", (F.col("start") + F.col("n_tokens")).alias("end"))
    attends = (deeper.join(above, "ancestor").groupBy("path")
               .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("attends"),
                    F.sum(F.col("end") - F.col("start")).alias("position")))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    placed = (nodes.drop("n_tokens").join(starts, "path").join(attends, "path", "left")
              .select("path", "tree", "start", F.coalesce("position", F.lit(0)).alias("position"), "ids", "loss_from", "loss_to",
                      F.coalesce("attends", none).alias("attends")))
    return placed, members.select("conv_id", "depth", "path")


def _read_rows(vocabulary: str):
    def run(batches):
        encoding = tokens.load(vocabulary)
        for batch in batches:
            rows = []
            for path, data, low, high in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(data, "<u4").tolist()
                written = encoding.decode(ids)
                role, _, text = written.removeprefix(START).removesuffix(END).partition(AFTER_ROLE)
                while role.endswith("\\") and (len(role) - len(role.rstrip("\\"))) % 2:
                    more, _, text = text.partition(AFTER_ROLE)
                    role += AFTER_ROLE + more
                rows.append((path, unescape(role), unescape(text), unescape(encoding.decode(ids[low:high])), len(written)))
            types = (pa.binary(), pa.string(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                                             ["path", "role", "text", "trained", "chars"])
    return run


def read_conversations(nodes: DataFrame, members: DataFrame, vocabulary: str) -> DataFrame:
    """Conversations read back from their tokens: digests of all turns and of the text under the loss mask."""
    read = nodes.select("path", "ids", "loss_from", "loss_to").mapInArrow(
        _read_rows(vocabulary), "path binary, role string, text string, trained string, chars long")
    joined = lambda *parts: F.array_join(F.transform("turns", lambda t: F.concat(*[t[p] if p != "\n" else F.lit(p) for p in parts])), "")
    return (members.join(read, "path").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text", "trained"))).alias("turns"),
                 F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(joined("role", "\n", "text", "\n"), 256).alias("turns_sha256"),
                    F.length(joined("trained")).cast("long").alias("loss_chars"),
                    F.sha2(joined("trained"), 256).alias("loss_sha256"), "formatted_chars"))
