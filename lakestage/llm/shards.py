"""Cut a corpus into shards along a Hilbert curve through its metadata.

Source, language and text size are quantised at their own quantiles, so each document falls in a cell of
a small cube. The Hilbert curve visits the cube's cells so that neighbours on the curve are neighbours
in all dimensions. Sorting by curve position and cutting equal runs gives files with narrow ranges
of every dimension, which a reader can skip by their statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.llm.text import whole_text

BITS = 4  # levels per dimension: 2 ** BITS
SPLITS = 16  # parts of a cell that are ranked on their own


def hilbert_index(x: Column, y: Column, z: Column, bits: int = BITS) -> Column:
    """Position on the three-dimensional Hilbert curve of the cell (x, y, z), each from 0 to ``2**bits - 1``.

    Level by level from the top bits, the octant's rank on the curve depends on the entry corner and the
    direction in which the curve crosses the enclosing cube; both are carried to the next level.
    """
    gray_rank = F.array(*map(F.lit, (0, 1, 3, 2, 7, 6, 4, 5)))  # rank of each corner in Gray-code order
    entry = F.array(*map(F.lit, (0, 0, 0, 3, 3, 6, 6, 5)))  # entry corner of the octant with each rank
    crossing = F.array(*map(F.lit, (0, 1, 1, 2, 2, 1, 1, 0)))  # its direction
    left = lambda v, n: ((v * F.element_at(F.array(*map(F.lit, (1, 2, 4))), n + 1)).cast("int"))
    wrap = lambda v: v.bitwiseAND(F.lit(7)).bitwiseOR(F.shiftright(v, 3))  # 3-bit rotation after a left shift
    bit = lambda v, i: F.call_function("getbit", v.cast("int"), i).cast("int")

    def step(s: Column, i: Column) -> Column:
        turn = (s["d"] + 1) % 3
        corner = (bit(x, i) + 2 * bit(y, i) + 4 * bit(z, i)).bitwiseXOR(s["e"])
        rank = F.get(gray_rank, wrap(left(corner, (3 - turn) % 3)))
        return F.struct(
            (s["h"] * 8 + rank).cast("int").alias("h"),
            s["e"].bitwiseXOR(wrap(left(F.get(entry, rank), turn))).cast("int").alias("e"),
            ((s["d"] + F.get(crossing, rank) + 1) % 3).cast("int").alias("d"),
        )

    start = F.struct(F.lit(0).alias("h"), F.lit(0).alias("e"), F.lit(0).alias("d"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, step)["h"]


def _text_key(c: str) -> Column:
    """The whole text behind a mark; a null becomes the empty text, which comes first."""
    return F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))


def _text_edges(rows: DataFrame, c: str) -> list[str]:
    """The values of ``c`` at which the rows in its order pass each of ``2**BITS`` equal parts; only counts per value are summed."""
    counts = rows.groupBy(c).agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.orderBy(c).rowsBetween(Window.unboundedPreceding, 0))
    sums = counts.select(c, "n", up_to.alias("to"), F.sum("n").over(Window.partitionBy()).alias("all"))
    part = lambda at: F.floor(at * 2**BITS / F.col("all"))
    return [r[0] for r in sums.where(part(F.col("to")) > part(F.col("to") - F.col("n"))).select(c).collect()]


def described(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32`` and the dimensions to sort by."""
    text = whole_text("text")
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        _text_key("source").alias("by_source"),
        _text_key("lang").alias("by_lang"),
    )


def curve_shards(described: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0 upwards in each shard), with counts at most one apart.

    ``described`` has ``doc_id``, ``size``, ``text_crc32``, ``by_source`` and ``by_lang``; all columns are kept, and
    rows come sorted by shard and slot. Equal rows get different slots. An empty table gives an empty
    result. A cell may hold most rows: each cell is split by a hash of the row before rows are numbered, and
    only the counts of the parts (at most ``8**BITS * SPLITS``) are summed in one place.
    """
    dims = ("by_source", "by_lang", "size")
    cuts = [i / 2**BITS for i in range(1, 2**BITS)]
    edges = {c: _text_edges(described, c) for c in dims[:2]} | described.agg(F.percentile_approx("size", cuts, 1000).alias("size")).first().asDict()

    def level(c: str) -> Column:
        above = [F.when(F.col(c) > F.lit(e), 1).otherwise(0) for e in sorted(set(edges[c] or []))]
        return sum(above, F.lit(0))

    draw = F.xxhash64("doc_id", "text_crc32", "size")
    rows = described.withColumns({"_x": level("by_source"), "_y": level("by_lang"), "_z": level("size"), "_draw": draw})
    part = hilbert_index(F.col("_x"), F.col("_y"), F.col("_z")) * SPLITS + F.pmod("_draw", F.lit(SPLITS)).cast("int")
    rows = rows.withColumn("_part", part)
    counts = rows.groupBy("_part").agg(F.count("*").alias("n"))
    everyone, so_far = Window.partitionBy(), Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("_before"), F.sum("n").over(everyone).alias("_n")
    )
    in_part = F.row_number().over(Window.partitionBy("_part").orderBy("_draw", "doc_id")) - 1
    ranked = rows.withColumn("_in_part", in_part).join(F.broadcast(offsets), "_part")
    rank, n = F.col("_before") + F.col("_in_part"), F.col("_n")
    shard = F.expr(f"({shards} * (_before + _in_part)) div _n")
    first = F.expr(f"(shard * _n + {shards - 1}) div {shards}")
    return (
        ranked.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (rank - first).cast("long"))
        .drop("_x", "_y", "_z", "_draw", "_part", "_in_part", "_before", "_n")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
