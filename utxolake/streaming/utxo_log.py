"""The UTXO state as a log of changes that is merged on reading and compacted as it grows.

A micro-batch folds the UTXO events of the heights it touched and appends the result as one segment, so its
cost follows its own rows and not the history. The state of a UTXO is the fold of its rows in all
segments; the fold does not care about order or repeats. ``FAN`` segments of one level are merged
into one of the next, so there are about log(batches) rows to read for each UTXO at most.

Layout: ``utxo_log/level=k/segment=i`` covers micro-batches ``i * FAN**k`` up to ``(i + 1) * FAN**k``. A replayed
micro-batch writes its own segment again. Segments that were merged are no longer read and can be removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.operators import utxo as ux
from utxolake.schemas import FEED_SCHEMAS
from utxolake.sources.feed import Feed
from utxolake.sources.staging import stage
from utxolake.streaming.upserts import STREAMED, ModelStream, _exists

#: Segments of one level that are merged into one of the next.
FAN = 16


class UtxoLog:
    """Segments of partial UTXO states under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fan: int = FAN):
        self.spark, self.root, self.fan = spark, f"{root.rstrip('/')}/utxo_log", fan

    def path(self, level: int, segment: int) -> str:
        return f"{self.root}/level={level}/segment={segment}"

    def has(self, level: int, segment: int) -> bool:
        return _exists(self.spark, f"{self.path(level, segment)}/_SUCCESS")

    def append(self, states: DataFrame, batch: int) -> None:
        """Write the segment of a micro-batch, and merge every level that it completes."""
        states.write.mode("overwrite").parquet(self.path(0, batch))
        level, done = 0, batch + 1
        while done % self.fan == 0:
            done, level = done // self.fan, level + 1
            parts = [(level - 1, i) for i in range((done - 1) * self.fan, done * self.fan)]
            self.merged(parts).write.mode("overwrite").parquet(self.path(level, done - 1))

    def live(self) -> list[tuple[int, int]]:
        """The segments that cover all micro-batches once, oldest first."""
        top = 0
        while self.has(top + 1, 0):
            top += 1
        found, at = [], 0
        for level in range(top, -1, -1):
            while self.has(level, at):
                found.append((level, at))
                at += 1
            at *= self.fan
        return found

    def merged(self, segments: list[tuple[int, int]]) -> DataFrame:
        """One partial state per UTXO. Of two versions of an event the later segment's counts: it saw more deliveries."""
        rows = reduce(DataFrame.unionByName, [self.spark.read.parquet(self.path(*s)).withColumn("age", F.lit(-k)) for k, s in enumerate(segments)])

        def first(side: str):
            place = F.struct(f"{side}.block_height", f"{side}.tx_index", f"{side}.position", "age")
            return F.min_by(side, F.when(F.col(side).isNotNull(), place)).alias(side)

        return rows.groupBy("utxo_id").agg(first("c"), first("s"))

    def state(self) -> DataFrame:
        """The current state of every UTXO."""
        segments = self.live()
        if not segments:
            empty = Feed.from_frames(self.spark, **{t: self.spark.createDataFrame([], ddl) for t, ddl in FEED_SCHEMAS.items()})
            return ux.utxo_state(empty)
        return self.merged(segments).select(*ux.state_columns())


class UtxoStateStream(ModelStream):
    """Feeds the log from the block, transaction and status streams."""

    def __init__(self, spark: SparkSession, feed_root: str, out_root: str, trigger: dict | None = None, fan: int = FAN):
        super().__init__(spark, feed_root, out_root, [], ["feed_blocks", "feed_transactions", "feed_statuses"], trigger)
        self.log = UtxoLog(spark, out_root, fan)

    def _heights_stream(self) -> DataFrame:
        read = lambda t: self.spark.readStream.schema(FEED_SCHEMAS[t] + ", hb bigint").parquet(f"{self.root}/_staged/{t}")
        return reduce(DataFrame.unionByName, [read(t).select("hb", F.col(STREAMED[t]).alias("touched")) for t in self.sources])

    def refresh(self, batch: DataFrame, batch_id: int) -> None:
        """Folds the touched heights anew from all that is staged of them, as a status may land long before its transaction."""
        touched = stage(batch.distinct(), "touched_heights")
        feed = self.staged_feed([r["hb"] for r in touched.select("hb").distinct().collect()])
        cut = lambda t: feed.raw(t).join(touched.select("touched"), F.col(STREAMED[t]) == F.col("touched"), "left_semi")
        self.log.append(ux.partial_state(ux.utxo_event_rows(feed.with_frames(**{t: cut(t) for t in self.sources}))), batch_id)


def stream_upsert_utxo_state(spark: SparkSession, feed_root: str, out_root: str, trigger: dict | None = None, fan: int = FAN) -> DataFrame:
    """Take in what landed since the last run and return the current state of every UTXO."""
    stream = UtxoStateStream(spark, feed_root, out_root, trigger, fan)
    stream.run()
    return stream.log.state()
