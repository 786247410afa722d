"""Mixing sources to target weights by pivotal dependent rounding.

A source that should supply 1.3 times its words asks every document for 1.3
copies. Documents are whole, so the fractions must be rounded, and rounding each
on its own would let the source's total drift. Instead two documents of a source
at a time trade expected words, at random and in either direction, until one of
them has a whole number of copies. The source's total stays as it was, and every
document keeps its expected number of copies. Each bucket of documents ends with
one undecided document per source; a reduction tree pairs those in turn.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import texts
from blotter.sources.storage import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
BUCKET_ROWS = 4_096
FAN_IN = 256
UNITS = "unit long, source_no long, bucket long, size long, share double, tag long"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words to take from each source, from rows with `source` and `size`.

    Sources in order of their names' code points (a null name last) weigh `weights`, repeating.
    Together they supply `share` times all words, each at most `MOST_COPIES` times its own;
    what a full source can't supply goes to the others by weight. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(by_name) - 1
    weighed = totals.select(
        "source", "source_size", number.cast("long").alias("source_no"),
        F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")).alias("weight"),
        (F.sum("source_size").over(everything) * share).alias("budget"))
    # Sources fill up in order of capacity for their weight; the level at which the rest still fit is the answer.
    most = F.col("source_size") * MOST_COPIES
    filling = Window.orderBy(most / F.col("weight"), "source_no")
    left = F.col("budget") - F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= most, F.col("level"))
    return levels.select("source", "source_no", "source_size", F.least(
        most.cast("double"), F.max(fits).over(everything) * F.col("weight")).alias("target"))


def trade(first: list, second: list, draw: float) -> None:
    """Move expected words between two [size, share] units until one share is 0 or 1; the sum of size * share stays."""
    (size, share), (other_size, other_share) = first, second
    gain = min((1 - share) * size, other_share * other_size)
    loss = min(share * size, (1 - other_share) * other_size)
    if draw * (gain + loss) < loss:
        first[1] = 1.0 if gain == (1 - share) * size else share + gain / size
        second[1] = 0.0 if gain == other_share * other_size else other_share - gain / other_size
    else:
        first[1] = 0.0 if loss == share * size else share - loss / size
        second[1] = 1.0 if loss == (1 - other_share) * other_size else other_share + loss / other_size


def _round_buckets(last: bool, seed: str):
    """Trade within each run of rows of one bucket and source; the undecided row is rounded at random if `last`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, open_row, draws = None, None, random.Random()

        def closed(row: list) -> list:
            return [*row[:4], float(draws.random() < row[4]), row[5]] if last else row

        for batch in batches:
            done = []
            for unit, source_no, bucket, size, share, tag in zip(*(c.to_pylist() for c in batch.columns)):
                if (source_no, bucket) != group:
                    if open_row:
                        done.append(closed(open_row))
                    group, open_row, draws = (source_no, bucket), None, random.Random(f"{seed}/{source_no}/{bucket}")
                row = [unit, source_no, bucket, size, share, tag]
                if open_row:
                    pair = [[open_row[3], open_row[4]], [size, share]]
                    trade(*pair, draws.random())
                    open_row[4], row[4] = pair[0][1], pair[1][1]
                rows = [open_row, row] if open_row else [row]
                done += [r for r in rows if r[4] in (0.0, 1.0)]
                open_row = next((r for r in rows if 0.0 < r[4] < 1.0), None)
            yield as_batch(done, batch.schema)
        if open_row:
            yield as_batch([closed(open_row)], batch.schema)

    def as_batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    return run


def round_shares(units: DataFrame, rows: int, seed: int = 42) -> DataFrame:
    """Whole copies (0 or 1) for units with a fractional `share`, each source's sum of size * share kept.

    Units have a `tag`, which alone decides between units of equal size, so that the outcome does not depend
    on how rows are spread over files and tasks. `rows` is the number of units and sets the depth of the
    reduction tree. Large documents trade first, so a small one is left over: a source misses its target by
    less than that one document.
    """
    buckets = max(1, -(-rows // BUCKET_ROWS))
    left = units.withColumn("bucket", F.pmod(F.xxhash64("tag", F.lit(seed)), F.lit(buckets)))
    settled = None
    for level in range(64):
        last = buckets == 1
        dealt = (left.select("unit", "source_no", "bucket", "size", "share", "tag")
                 .repartition("bucket", "source_no")
                 .sortWithinPartitions("bucket", "source_no", F.desc("size"), "tag"))
        result = stored(dealt.mapInArrow(_round_buckets(last, f"{seed}/{level}"), UNITS), "mixing")
        whole = result.filter("share in (0.0, 1.0)").select("unit", "share")
        settled = whole if settled is None else settled.union(whole)
        if last:
            return settled
        left = result.filter("share > 0.0 and share < 1.0").withColumn("bucket", F.expr(f"bucket div {FAN_IN}"))
        buckets = -(-buckets // FAN_IN)


def mix(rows: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id",
        weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, seed: int = 42) -> DataFrame:
    """The struct `row_` of every input row with source_size, target, and the whole number of `copies` that the mix takes.

    Reruns agree, however the rows are spread over files: the draws depend on `key` and size alone. Null sources
    form a source of their own; repeated rows are decided one by one; rows of size 0 add nothing to the mix and
    keep one copy; an empty table stays empty.
    """
    packed = stored(texts.packed(rows).withColumn("unit", F.monotonically_increasing_id()), "mixing-rows")
    sizes = packed.select("unit", F.col(f"row_.`{source}`").alias("source"), F.col(f"row_.`{size}`").alias("size"),
                          F.xxhash64(f"row_.`{key}`", f"row_.`{size}`").alias("tag"))
    targets = stored(source_targets(sizes, weights, share), "mixing-targets")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rated = sizes.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        "unit", "source_no", "source_size", "target", "size", "tag",
        F.floor(rate).alias("base"), (rate - F.floor(rate)).alias("share"))
    open_units = rated.filter("share > 0").select("unit", "source_no", "size", "share", "tag")
    extra = round_shares(open_units, packed.count(), seed)
    decided = rated.drop("share").join(extra, "unit", "left").select(
        "unit", "source_size", "target", (F.col("base") + F.coalesce("share", F.lit(0.0))).cast("long").alias("copies"))
    return packed.join(decided, "unit").select("row_", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The training mix itself: every document as often as the mix takes it, with the input's columns.

    Texts without words count for no target and are taken like others of their source. Repeated rows count one by one,
    a null source is a source of its own, and an empty table stays empty.
    """
    sized = texts.packed(docs, "doc").select("doc", "doc.doc_id", "doc.source",
                                             texts.count_of(F.col("doc.text"), texts.SPACED_WORD).alias("size"))
    taken = mix(sized).filter("copies > 0").select(
        "row_.doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return taken.select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document: doc_id, size, source_size, target, taken, copies.

    A size is a text's number of words between white space, 0 for a null text.
    """
    sized = texts.read(spark, data_dir, "documents").select(
        "doc_id", "source", texts.count_of(F.col("text"), texts.SPACED_WORD).alias("size"))
    return mix(sized).select("row_.doc_id", "row_.size", "source_size", "target",
                             (F.col("copies") * F.col("row_.size")).alias("taken"), "copies")
