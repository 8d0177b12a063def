"""Removal of lines that an earlier document already holds.

The first document to hold a line owns it. The owners of all lines seen so far
lie in sorted runs: tables of line hashes, bucketed and sorted by hash, in
levels. Documents are taken in batches of ascending id. A batch's lines are
anti-joined with every run by merging, without moving or sorting the runs, and
what is new becomes a run of its own. When a level has collected enough runs,
they are compacted into one run of the next level.
"""

from __future__ import annotations

import uuid
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.session import run_dir

BLANKS = " \t\n\x0b\x0c\r"
LEAST = 10
FANOUT = 2
BATCH_LINES = 200_000_000
"""Lines of a batch at most, as far as documents can be told apart by id."""
LEAST_BATCHES = FANOUT + 2
COMMON = 1000
"""Lines that make up more than one in so many of all lines are joined apart."""


class LineRuns:
    """Levelled sorted runs of (hash1, hash2, owner)."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.folder = run_dir(spark, "line_runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.repartition(self.buckets, "hash1", "hash2").write.bucketBy(self.buckets, "hash1", "hash2").sortBy("hash1", "hash2")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)

    def _remove(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def owners(self) -> DataFrame:
        """The owner of every line seen so far."""
        return reduce(DataFrame.union, self.runs())

    def add(self, lines: DataFrame) -> None:
        """Record lines (doc_id, hash1, hash2) of documents with larger ids than all before."""
        new = lines.groupBy("hash1", "hash2").agg(F.min("doc_id").alias("owner"))
        for run in self.runs():
            new = new.join(run.hint("merge"), ["hash1", "hash2"], "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) > self.fanout:
            names, self.levels[level] = self.levels[level], []
            self._write(reduce(DataFrame.union, map(self.spark.table, names)), level + 1)
            self._remove(names)
            level += 1

    def close(self) -> None:
        """Remove the runs' tables and files."""
        self._remove([name for level in self.levels for name in level])
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """doc_id, version, position, hash1, hash2 of every line that can be a repeat."""
    key = F.translate(F.btrim("line", F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)
    return (docs.where("doc_id is not null").select("doc_id", "version", F.posexplode("lines").alias("position", "line"))
            .withColumn("key", key).where(F.char_length("key") >= least)
            .select("doc_id", "version", "position", F.xxhash64("key").alias("hash1"), F.xxhash64(F.lit(1), "key").alias("hash2")))


def _repeats(lines: DataFrame, owners: DataFrame, total: int) -> DataFrame:
    """The lines that another document owns.

    A line found in very many documents would meet its owner in one task. There can be
    no more than COMMON such lines, so their owners are sent to all tasks instead.
    """
    key = ["hash1", "hash2"]
    common = lines.groupBy(*key).count().where(F.col("count") * COMMON > total).select(*key).checkpoint()
    apart = lines.join(F.broadcast(owners.join(F.broadcast(common), key)), key)
    rest = lines.join(F.broadcast(common), key, "left_anti").join(owners, key)
    return apart.union(rest.select(apart.columns)).where("owner <> doc_id")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST, batch_lines: int = BATCH_LINES) -> DataFrame:
    """``docs`` with repeated lines removed from the text, and the columns n_lines, n_dropped.

    Lines are compared without blanks at both ends and with A-Z lower-cased.
    A line of ``least`` or more characters found in two or more documents stays
    only in the one with the smallest id; all other lines stay, repeats within
    one document included. A null text stays null and counts as one empty line.
    A document without an id keeps all its lines and owns none. Rows with the
    same id are one document. Columns named n_lines or n_dropped are replaced;
    all others pass through unchanged.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")
    split = docs.select(F.struct(*docs.columns).dropFields(text_col).alias("rest") if len(docs.columns) > 1 else F.lit(None).alias("rest"),
                        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), F.split(text, "\n", -1).alias("lines"))
    lines = _lines(split, least).checkpoint()
    total = lines.count()
    batches = max(LEAST_BATCHES, -(-total // batch_lines))
    borders = sorted(set(lines.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)))
    runs = LineRuns(spark)
    try:
        for low, high in zip([None, *borders], [*borders, None], strict=True):
            batch = lines if low is None else lines.where(F.col("doc_id") > low)
            runs.add(batch if high is None else batch.where(F.col("doc_id") <= high))
        dropped = (_repeats(lines, runs.owners(), total)
                   .groupBy("doc_id", "version").agg(F.collect_set("position").alias("dropped")).checkpoint())
    finally:
        runs.close()
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"), lambda k: F.get("lines", k))
    cleaned = split.join(dropped, ["doc_id", "version"], "left").select(
        "rest", F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
        F.when(F.col("lines").isNull(), 1).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))
    columns = [F.col("text").alias(c) if c == text_col else F.col("rest").getField(c).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cleaned.select(*columns, "n_lines", "n_dropped")
