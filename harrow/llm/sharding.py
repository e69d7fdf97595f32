"""Sharding by balanced label propagation: copies of a text meet in one shard, and shards stay even.

Documents with equal texts are linked. Each starts in a shard picked by a hash
of its id. Round by round, linked documents move to the shard where most of
their neighbours are, as far as the shards' quotas allow, until no link between
shards is left that a move could mend. Only a group that fits no shard as a
whole is cut, into as few parts as possible. Documents without links then fill
the shards so that their counts differ by at most one. All steps are DataFrame
operations on a few numbers per document.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harrow.llm.storage import written
from harrow.session import read_table


def numbered(rows: DataFrame, group: str, parts: int, order: list[str]) -> DataFrame:
    """Adds ``number``, gapless from 0 within each value of ``group``.

    Rows are numbered inside hashed parts of a group and shifted by the counts
    of the parts before, so no task holds a whole group.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    shifts = rows.groupBy(group, "part").agg(F.count("*").alias("rows")).withColumn(
        "shift", F.sum("rows").over(Window.partitionBy(group).orderBy("part")) - F.col("rows")).drop("rows")
    inside = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    return (rows.withColumn("inside", inside).join(shifts, [group, "part"])
            .withColumn("number", F.col("inside") + F.col("shift")).drop("inside", "shift", "part"))


def place_groups(groups: list[tuple[str, int, int]], room: list[int]) -> list[tuple[str, int, int]]:
    """``key, shard, n`` for (key, label, n) groups, the largest first; takes their places from ``room``."""
    placed = []
    for key, label, n in sorted(groups, key=lambda group: (-group[2], group[0])):
        while n:
            fitting = [s for s, free in enumerate(room) if free >= n]
            if label in fitting:
                shard = label
            elif fitting:
                shard = min(fitting, key=room.__getitem__)
            else:
                shard = room.index(max(room))
            part = min(n, room[shard])
            placed.append((key, shard, part))
            room[shard] -= part
            n -= part
    return placed


def place_large(large: DataFrame, room: list[int]) -> DataFrame:
    """``key, shard, n`` for the few groups that are large against the room left."""
    placed = place_groups([(r["key"], r["seats"][0], r["n"]) for r in large.select("key", "seats", "n").collect()], room)
    listed = F.from_json(F.lit(json.dumps(placed)), "array<array<string>>")
    return large.sparkSession.range(1).select(F.explode(listed).alias("x")).select(
        F.col("x")[0].alias("key"), F.col("x")[1].cast("int").alias("shard"), F.col("x")[2].cast("long").alias("n"))


def propagate(groups: DataFrame, room: list[int], turn: int, cells: int = 1024) -> tuple[DataFrame, DataFrame, int]:
    """One round of moves: the groups that a shard took in, the others and how many these are.

    Copies follow each other to the shard that holds most of them, in the next
    round to the second of their shards and so on, then to any other, drawn by
    the room left. A shard that lacks room for a group is not asked. Each
    shard takes whole cells of groups while its quota lasts.
    """
    def drawn(s: Column) -> Column:
        even = (F.pmod(F.xxhash64(F.col("key"), F.lit(turn), s["shard"]), F.lit(1 << 30)) + 0.5) / (1 << 30)
        return F.when(s["room"] >= F.col("n"), F.struct((F.log(even) / s["room"]).alias("score"), s["shard"].alias("shard")))

    shards = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(free).cast("long").alias("room")) for s, free in enumerate(room)])
    seat = F.get("seats", F.lit(turn))
    asks = groups.withColumn("shard", F.coalesce(
        F.when(pick(room, seat) >= F.col("n"), seat), F.array_max(F.transform(shards, drawn))["shard"])).withColumn(
        "cell", F.pmod(F.xxhash64("key", F.lit(-1 - turn)), F.lit(cells)))
    upto = F.sum("asked").over(Window.partitionBy("shard").orderBy("cell"))
    # At most ``cells`` rows per shard, whatever the number of groups.
    quotas = asks.groupBy("shard", "cell").agg(F.sum("n").alias("asked")).where(
        "shard is not null").withColumn("taken", upto <= pick(room, F.col("shard"))).select("shard", "cell", "taken")
    moved = written(asks.join(F.broadcast(quotas), ["shard", "cell"], "left").select(
        "key", "seats", "n", "shard", F.coalesce("taken", F.lit(False)).alias("taken")), "shard_moves")
    left = 0
    for row in moved.groupBy("taken", "shard").agg(F.sum("n").alias("n"), F.count("*").alias("groups")).collect():
        if row["taken"]:
            room[row["shard"]] -= row["n"]
        else:
            left += row["groups"]
    return moved.where("taken").select("key", "shard", "n"), moved.where("not taken").select("key", "seats", "n"), left


def place_linked(groups: DataFrame, room: list[int], fineness: int) -> DataFrame:
    """``key, shard, n`` for all (key, seats, n) groups, by rounds of moves until each has its place.

    Before each round, the groups larger than a ``fineness``-th of the largest
    room are placed one by one, so that small ones do not split the room that
    these need. All groups fit the room together, hence fewer than
    ``fineness`` times the number of shards are that large.
    """
    placed, left, turn = [], groups.count(), 0
    while left:
        large = F.col("n") * fineness > max(room)
        placed.append(place_large(groups.where(large), room))
        moved, groups, left = propagate(groups.where(~large), room, turn)
        placed.append(moved)
        turn += 1
    none = groups.select("key", F.lit(0).alias("shard"), "n").limit(0)
    return reduce(DataFrame.union, placed, none)


def settle_linked(rows: DataFrame, chunks: DataFrame, parts: int) -> DataFrame:
    """``rows`` with ``wish``: the shard that its text's chunks give each document, null for a text without copies."""
    plan = chunks.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("shard", "n"))).alias("plan"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    # Only linked texts need a place among their copies; a text has at most ``parts`` rows here.
    cells = rows.groupBy("key", "part").agg(F.count("*").alias("rows")).join(plan, "key").withColumn(
        "shift", F.sum("rows").over(Window.partitionBy("key").orderBy("part")) - F.col("rows")).drop("rows")
    place = F.row_number().over(Window.partitionBy("key", "part").orderBy("doc_id")) - 1 + F.col("shift")
    upto = lambda i: F.aggregate(F.slice("plan", 1, i + 1), F.lit(0).cast("long"), lambda t, x: t + x["n"])
    wish = F.filter(F.transform("plan", lambda x, i: F.struct(upto(i).alias("end"), x["shard"].alias("shard"))),
                    lambda x: x["end"] > F.col("place"))[0]["shard"]
    return (rows.join(cells, ["key", "part"], "left").withColumn("place", place).withColumn("wish", wish)
            .drop("part", "plan", "shift", "place"))


def pick(values: list[int], at: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), at.cast("int") + 1)


def shard_documents(documents: DataFrame, shards: int = 8, fineness: int = 64,
                    part_rows: int = 50_000) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row.

    Counts of shards differ by at most one and slots are gapless from 0. Size
    is the text's UTF-8 bytes plus one; a null text has none and counts as a
    copy of the empty text. Rows that share an id are separate documents.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("key")), "shard_rows")
    total = rows.count()
    parts = 1 + total // part_rows
    started = rows.groupBy("key", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")).agg(
        F.count("*").alias("n"))
    # A text's shards, that with most of its copies first; ties are drawn.
    seat = F.struct((-F.col("n")).alias("fewest"), F.xxhash64("key", "shard").alias("draw"), "shard")
    groups = written(started.groupBy("key").agg(
        F.array_sort(F.collect_list(seat))["shard"].alias("seats"), F.sum("n").alias("n")).where("n > 1"), "shard_groups")
    target = [total // shards + (s < total % shards) for s in range(shards)]
    chunks = written(place_linked(groups, list(target), fineness), "shard_chunks")

    settled = settle_linked(rows, chunks, parts).withColumn("wish", F.coalesce("wish", F.lit(-1)))
    settled = written(numbered(settled, "wish", parts, ["doc_id", "size", "text_crc32"]), "shard_numbers")
    wished = {r["wish"]: r["count"] for r in settled.groupBy("wish").count().collect()}
    # Documents beyond a shard's share and those without copies form one queue that fills the open places in turn.
    over = [max(0, wished.get(s, 0) - target[s]) for s in range(shards)]
    taken = [min(wished.get(s, 0), target[s]) for s in range(shards)]
    queue_start = [sum(over[:s]) - target[s] for s in range(shards)]
    filled = [sum(target[:s + 1]) - sum(taken[:s + 1]) for s in range(shards)]
    wish, number = F.col("wish"), F.col("number")
    queued = F.when(wish < 0, number + sum(over)).when(number >= pick(target, wish), number + pick(queue_start, wish))
    to = F.size(F.filter(F.array(*[F.lit(x).cast("long") for x in filled]), lambda end: end <= F.col("queued")))
    first = [taken[s] - (filled[s - 1] if s else 0) for s in range(shards)]
    return (settled.withColumn("queued", queued)
            .withColumn("shard", F.when(F.col("queued").isNull(), wish).otherwise(to).cast("int"))
            .withColumn("slot", F.when(F.col("queued").isNull(), number)
                        .otherwise(F.col("queued") + pick(first, F.col("shard"))).cast("long"))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def shard_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of equal row counts that keep copies of a text together."""
    placed = shard_documents(read_table(spark, tables, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
