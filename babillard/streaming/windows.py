"""Live totals that can still change after they were given out.

Each micro-batch adds its lines to the totals that are still open, such as those
of the current hour.  A total closes once the latest arrival lies far enough
behind its end, and is then given out.  A line that comes later still counts: it
is given out at once as a further row.  Readers merge the rows, so the result is
the same in whatever order lines arrive.

A batch reads and writes only its own totals and the open ones.  From time to
time all rows given out are merged into one table, so that readers need not go
through the folders of all batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babillard.sources.tables import latest_epoch, write_whole

#: After so many batches their rows are merged.
MERGE_EVERY = 100


class LiveTotals:
    """Totals kept below the folder ``path``.  Subclasses say how rows of a
    stream become totals and how totals merge; ``end`` is an SQL expression for
    the time at which one closes."""

    path: str
    end: str

    def count(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def merge(self, totals: DataFrame) -> DataFrame:
        raise NotImplementedError

    def writer(self) -> Callable[[DataFrame, int], None]:
        """What to do with each micro-batch of rows with ``received_at``.  A batch
        that runs again changes nothing."""

        def write(batch: DataFrame, epoch: int) -> None:
            spark, folder = batch.sparkSession, f"{self.path}/batches/epoch={epoch:020d}"
            marks = [batch.agg(F.max("received_at")).first()[0]]
            totals = self.count(batch)
            if epoch:
                before = spark.read.parquet(f"{self.path}/batches/epoch={epoch - 1:020d}")
                # The latest arrival so far comes along with every row.
                marks.append(before.agg(F.max("latest")).first()[0])
                totals = totals.unionByName(before.where("open").drop("open", "latest"))
            latest = max((m for m in marks if m is not None), default=None)
            totals = self.merge(totals).withColumn("latest", F.lit(latest).cast("timestamp"))
            write_whole(totals.withColumn("open", F.expr(f"coalesce({self.end} > latest, true)")), folder)
            if (epoch + 1) % MERGE_EVERY == 0:
                write_whole(self.merge(self._closed(spark)), f"{self.path}/merged/epoch={epoch:020d}")

        return write

    def _closed(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(f"{self.path}/batches").where("not open").drop("open", "latest")
        merged = latest_epoch(spark, f"{self.path}/merged")
        if merged is None:
            return rows.drop("epoch")
        rows = rows.where(F.col("epoch") > int(merged.rsplit("=", 1)[1])).drop("epoch")
        return rows.unionByName(spark.read.parquet(merged))

    def read(self, spark: SparkSession, open_too: bool = True) -> DataFrame:
        """All closed totals, and with ``open_too`` the open ones as they stand."""
        rows = self._closed(spark)
        if open_too:
            last = spark.read.parquet(latest_epoch(spark, f"{self.path}/batches"))
            rows = rows.unionByName(last.where("open").drop("open", "latest"))
        return self.merge(rows)


@dataclass
class WindowTotals(LiveTotals):
    """Totals per window of ``length`` (``window_start``), which close ``delay``
    after its end.  ``first`` gives each total over the rows of a stream and
    ``again`` the same total over partial ones, by name; ``keys`` tell totals of
    one window apart."""

    path: str
    length: str
    delay: str
    keys: tuple[str, ...]
    first: dict[str, Column]
    again: dict[str, Column]

    @property
    def end(self) -> str:
        return f"window_start + interval {self.length} + interval {self.delay}"

    def count(self, rows: DataFrame) -> DataFrame:
        start = F.window("received_at", self.length)["start"].alias("window_start")
        return rows.groupBy(start, *self.keys).agg(*(c.alias(name) for name, c in self.first.items()))

    def merge(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy("window_start", *self.keys).agg(*(c.alias(name) for name, c in self.again.items()))


@dataclass
class SessionTotals(LiveTotals):
    """Sessions per ``key``: rows that arrive at most ``gap`` apart (``session_start``,
    ``last_at``, ``n``).  They close when nothing came for that long.  A late row
    can lengthen a session or join two."""

    path: str
    key: str
    gap: str

    @property
    def end(self) -> str:
        return f"last_at + interval {self.gap}"

    def count(self, rows: DataFrame) -> DataFrame:
        # Rows in one stretch as long as the gap belong together, so that even a
        # very busy key leaves few rows to put in order.
        stretch = F.window("received_at", self.gap)
        totals = F.min("received_at").alias("session_start"), F.max("received_at").alias("last_at"), F.count(F.lit(1)).alias("n")
        return rows.groupBy(self.key, stretch).agg(*totals).drop("window")

    def merge(self, totals: DataFrame) -> DataFrame:
        order = Window.partitionBy(self.key).orderBy("session_start", "last_at")
        before = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.coalesce(F.col("session_start") > before + F.expr(f"interval {self.gap}"), F.lit(True))
        numbered = totals.withColumn("apart", apart).withColumn("number", F.sum(F.col("apart").cast("int")).over(order))
        return numbered.groupBy(self.key, "number").agg(
            F.min("session_start").alias("session_start"), F.max("last_at").alias("last_at"), F.sum("n").alias("n")
        ).drop("number")
