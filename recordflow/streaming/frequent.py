"""Find frequent values (heavy hitters) in a stream using a mergeable Misra-Gries summary.

See Agarwal et al., "Mergeable Summaries", PODS 2012.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow import storage
from recordflow.schemas import LONG, TEXT, struct_of
from recordflow.sinks.commits import VersionedFolder
from recordflow.streaming import runner

# A sentinel row with a null value holds the exact total count of values seen.
_SUMMARY_SCHEMA = struct_of(value=TEXT, estimate=LONG)


@dataclass(frozen=True)
class FrequentValues:
    """Tracks approximate counts for up to ``counters`` values.

    Estimates never overcount, and undercount by at most total / (counters + 1).
    """

    root: str
    counters: int = 2000

    def start(
        self, df: DataFrame, column: str, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start a streaming query that counts the non-null values of a string column."""
        values = df.select(F.col(column).alias("value")).where(
            F.col("value").isNotNull()
        )
        writer = values.writeStream.foreachBatch(self._absorb)
        return runner.start(writer, storage.join(self.root, "checkpoint"), poll_seconds)

    def read(self, spark: SparkSession, share: float) -> DataFrame:
        """Return ``(value, estimate, total)`` for values that may reach ``share`` of the total."""
        threshold = share - 1 / (self.counters + 1)
        if threshold <= 0:
            raise ValueError(f"{self.counters} counters cannot find a share of {share}")
        summary = self._latest(spark)
        total = summary.where(F.col("value").isNull()).select("estimate").scalar()
        counts = summary.where(F.col("value").isNotNull()).withColumn("total", total)
        return counts.where(F.col("estimate") >= F.col("total") * threshold)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Batch 0 starts from an empty summary, ignoring any written under another checkpoint.
        summary = self._merged(self._latest(spark).where(F.lit(batch_id > 0)), batch_df)
        label = runner.batch_label(batch_df, batch_id)
        self._folder(spark).append(
            lambda commit, _: summary.write.parquet(commit.path), once=label
        )

    def _latest(self, spark: SparkSession) -> DataFrame:
        folder = self._folder(spark)
        last_commit = folder.latest()
        return folder.read(
            _SUMMARY_SCHEMA, "parquet", [last_commit.path] if last_commit else []
        )

    def _merged(self, summary: DataFrame, values: DataFrame) -> DataFrame:
        """Add exact batch counts, keep the top counters and subtract the largest evicted count."""
        value_and_sentinel = F.explode(F.array("value", F.lit(None))).alias("value")
        sorted_counts = F.sort_array(
            F.collect_list(F.struct("estimate", "value")), asc=False
        )
        top_counts = (
            values.select(value_and_sentinel, F.lit(1).alias("estimate"))
            .unionByName(summary)
            .groupBy("value")
            .agg(F.sum("estimate").alias("estimate"))
            .orderBy(F.desc("estimate"), "value")
            .limit(self.counters + 2)
            .agg(sorted_counts.alias("ranked"))
        )
        decrement = F.coalesce(F.get("ranked", self.counters + 1)["estimate"], F.lit(0))
        adjusted_estimate = F.col("estimate") - F.when(
            F.col("value").isNull(), 0
        ).otherwise(F.col("cut"))
        return (
            top_counts.select(decrement.alias("cut"), F.inline("ranked"))
            .select("value", adjusted_estimate.alias("estimate"))
            .where(F.col("estimate") > 0)
        )

    def _folder(self, spark: SparkSession) -> VersionedFolder:
        return VersionedFolder(spark, storage.join(self.root, "summaries"))
