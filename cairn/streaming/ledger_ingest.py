"""Continuous ingest of daily ledger files into four merge-on-read tables.

A Structured Streaming file source picks up each landed daily file once; each
micro-batch goes through :meth:`LedgerIngest.process_batch` (``foreachBatch``),
which appends the batch's rows to the four targets and records an audit:

* ``transactions``: one row per distinct hash of the batch (stored form);
* ``wallets``: one movement per input and output element, with the element's
  identity (hash, side, position) so replays merge away;
* ``witnesses``: every witness item as (id, bin);
* ``scripts``: every input and output script as (id, bin).

Every target is partitioned by ``batch`` and written with dynamic partition
overwrite, so a retried micro-batch (same id after a restart) replaces its own
output.  A commit marker is written last; readers only see committed batches.
Merging applies each target's rule at read time; ``compact`` rewrites the merged
result of all four targets as one new version and records the batches it
absorbed, so later batches keep merging on top of it.  Compacted transactions are
partitioned by month, the other targets by id.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import tables
from cairn.functions.checks import assert_rows
from cairn.functions.ids import hash_id, hex_bytes
from cairn.plans import ledger
from cairn.session import ensure_utc
from cairn.sources import fs
from cairn.sources.layout import write_sorted_partitioned

TARGETS = ("transactions", "wallets", "witnesses", "scripts")
ID_PARTS = 32
#: Names of daily files; intraday files beside them have other part numbers.
DAILY_FILES = "part-00000-*.parquet"
AUDIT_SCHEMA = ("batch string, date string, target string, rows_read long, rows_written long, "
                "error string, duration_ms long, written_at timestamp")


def stream_batch_key(epoch_id: int) -> str:
    """Key of a streaming micro-batch; a retried epoch gets the same key."""
    return f"s{int(epoch_id):012d}"


def wallet_identity_rows(batch: DataFrame) -> DataFrame:
    """One movement per input/output element with its identity (hash, side, pos)."""
    def element(side: str, value_in: bool):
        def build(e, i):
            value = F.coalesce(e.getField("value"), F.lit(0.0))
            return F.struct(
                F.lit(side).alias("side"), i.cast("long").alias("pos"),
                F.coalesce(e.getField("address"), F.lit("")).alias("address_text"),
                (value if value_in else F.lit(0.0)).alias("input_value"),
                F.lit(1 if value_in else 0).cast("long").alias("input_count"),
                (F.lit(0.0) if value_in else value).alias("output_value"),
                F.lit(0 if value_in else 1).cast("long").alias("output_count"))
        return build

    moves = F.concat(F.transform(F.coalesce("inputs", F.array()), element("in", True)),
                     F.transform(F.coalesce("outputs", F.array()), element("out", False)))
    return (batch.select("date", "hash", F.inline(moves))
            .withColumn("id", hash_id("address_text")))


class LedgerIngest:
    """Targets, commits and audit of one ingest, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def target(self, name: str) -> str:
        return f"{self.root}/targets/{name}"

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/audit"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted"

    # --- writing -----------------------------------------------------------------

    def batch_rows(self, batch: DataFrame) -> dict[str, DataFrame]:
        """The rows each target receives from one batch, tagged with the source date."""
        distinct = batch.dropDuplicates(["date", "hash"])
        tx = ledger.transaction_rows(distinct).withColumn("date", F.col("source_date"))
        wallets = wallet_identity_rows(batch)
        witnesses = (batch.select("date", F.explode("inputs").alias("i"))
                     .select("date", F.explode("i.txinwitness").alias("w"))
                     .select("date", F.col("w")))
        witness_bin = hex_bytes("w")
        witnesses = witnesses.select("date", hash_id(witness_bin).alias("id"), witness_bin.alias("bin"))
        scripts = batch.select("date", "inputs", "outputs")
        scripts = scripts.select("date", F.explode(F.concat(
            F.coalesce(F.col("inputs.script_hex"), F.array()),
            F.coalesce(F.col("outputs.script_hex"), F.array()))).alias("s"))
        text = F.coalesce(F.col("s"), F.lit(""))
        scripts = scripts.select("date", hash_id(text).alias("id"), hex_bytes(text).alias("bin"))
        return {"transactions": tx, "wallets": wallets, "witnesses": witnesses, "scripts": scripts}

    def process_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        """foreachBatch body: write the four targets, then the audit, then the commit marker."""
        self.write_batch(batch_df, stream_batch_key(epoch_id))

    def insert(self, df: DataFrame) -> str:
        """Append rows outside the stream (a manual insert or backfill) through the same path."""
        key = f"m{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
        self.write_batch(df, key)
        return key

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        started = time.time()
        batch = assert_rows(batch_df, F.col("hash").isNull() | F.col("date").isNull(),
                            "ledger row without hash or date").persist()
        try:
            read = batch.groupBy("date").agg(F.count(F.lit(1)).alias("rows_read"))
            audits = []
            for name, rows in self.batch_rows(batch).items():
                rows = rows.withColumn("batch", F.lit(batch_id))
                (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch").option("compression", "zstd").parquet(self.target(name)))
                written = self._written(name, batch_id).groupBy("date").agg(F.count(F.lit(1)).alias("rows_written"))
                audits.append(read.join(written, "date", "left").select(
                    "date", F.lit(name).alias("target"), "rows_read",
                    F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written")))
            audit = audits[0]
            for a in audits[1:]:
                audit = audit.unionByName(a)
            elapsed = int((time.time() - started) * 1000)
            self._write_audit(audit.select(F.lit(batch_id).alias("batch"), "*",
                                           F.lit("").alias("error"),
                                           F.lit(elapsed).cast("long").alias("duration_ms"),
                                           F.current_timestamp().alias("written_at")), batch_id)
            dates = batch.select("date").distinct()
            (dates.agg(F.sort_array(F.collect_list("date")).alias("dates"))
             .select(F.lit(batch_id).alias("batch"), "dates",
                     F.current_timestamp().alias("committed_at"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(self.commits))
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}"
            # Counted from the rows as they came: the checked ones may be what fails.
            failed = (batch_df.groupBy("date").agg(F.count(F.lit(1)).alias("rows_read"))
                      .select(F.lit(batch_id).alias("batch"), "date",
                              F.explode(F.array(*[F.lit(t) for t in TARGETS])).alias("target"),
                              "rows_read", F.lit(0).cast("long").alias("rows_written"),
                              F.lit(message).alias("error"),
                              F.lit(int((time.time() - started) * 1000)).cast("long").alias("duration_ms"),
                              F.current_timestamp().alias("written_at")))
            self._write_audit(failed, batch_id)
            raise
        finally:
            batch.unpersist()

    def _written(self, name: str, batch_id: str) -> DataFrame:
        """The dates of a batch's rows in a target, from its files: no row is computed again."""
        path = f"{self.target(name)}/batch={batch_id}"
        if not fs.exists(self.spark, path):  # a batch without rows for this target
            return self.spark.createDataFrame([], "date string")
        return self.spark.read.schema("date string").parquet(path)

    def _write_audit(self, audit: DataFrame, batch_id: str) -> None:
        (audit.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.audit_path))

    # --- reading -----------------------------------------------------------------

    def committed_batches(self) -> list[str]:
        if not fs.exists(self.spark, self.commits):
            return []
        return sorted(r.batch for r in self.spark.read.parquet(self.commits)
                      .select("batch").distinct().collect())

    def live(self) -> dict:
        """The live compacted ``version`` of all targets and the batches it has ``absorbed``."""
        pointer = f"{self.compacted}/_CURRENT"
        return json.loads(fs.read_text(self.spark, pointer)) if fs.exists(self.spark, pointer) else {}

    def pending(self, name: str, batches: list[str] | None = None) -> DataFrame | None:
        """Rows of a target from ``batches`` (all committed ones by default) that aren't compacted yet."""
        done = set(self.live().get("absorbed", []))
        ids = [b for b in (self.committed_batches() if batches is None else batches) if b not in done]
        if not ids or not fs.exists(self.spark, self.target(name)):
            return None
        return (self.spark.read.schema(self.target_schema(name)).parquet(self.target(name))
                .where(F.col("batch").isin(ids)))

    def target_schema(self, name: str):
        """Schema of a target's appended rows (known without reading any file)."""
        empty = self.spark.createDataFrame([], tables.LEDGER.schema)
        rows = self.batch_rows(empty)[name].withColumn("batch", F.lit("").cast("string"))
        return rows.schema

    def base(self, name: str) -> DataFrame | None:
        version = self.live().get("version")
        return None if version is None else self._read_version(version, name)

    def _read_version(self, version: str, name: str) -> DataFrame:
        schema = self._empty(name).schema.add("part", "string")
        return self.spark.read.schema(schema).parquet(f"{self.compacted}/{version}/{name}").drop("part")

    def merged(self, name: str, batches: list[str] | None = None) -> DataFrame:
        """A target with its merge rule applied over the compacted base and pending batches."""
        base, delta = self.base(name), self.pending(name, batches)
        if name == "transactions":
            parts = [p.drop("batch", "date") for p in (base, delta) if p is not None]
            return ledger.merge_transactions(_union(parts, self._empty("transactions")))
        if name in ("witnesses", "scripts"):
            parts = [p.select("id", "bin") for p in (base, delta) if p is not None]
            return ledger.merge_pairs(_union(parts, self._empty(name)))
        # wallets: deduplicate movements by identity, drop transactions already in
        # the compacted base, aggregate, then add the compacted per-id totals.
        parts = []
        if delta is not None:
            moves = delta.dropDuplicates(["hash", "side", "pos"])
            tx_base = self.base("transactions")
            if tx_base is not None:
                # The few new hashes pick possible replays out of the base: Spark broadcasts them, or
                # filters the base by a Bloom filter of them, before anything of it is shuffled.
                new = moves.select(hex_bytes("hash").alias("_seen")).distinct()
                seen = tx_base.select(F.col("hash").alias("_seen")).join(new, "_seen", "left_semi")
                moves = moves.join(seen, hex_bytes("hash") == F.col("_seen"), "left_anti")
            parts.append(ledger.merge_wallets(moves.select(
                "id", "input_value", "input_count", "output_value", "output_count",
                F.array("address_text").alias("orig"))))
        if base is not None:
            parts.append(base)
        if not parts:
            return self._empty("wallets")
        return ledger.merge_wallets(_union(parts, None))

    def _empty(self, name: str) -> DataFrame:
        schemas = {
            "transactions": None,
            "wallets": "id long, input_value double, input_count long, output_value double, "
                       "output_count long, orig array<string>",
            "witnesses": "id long, bin binary",
            "scripts": "id long, bin binary",
        }
        if name == "transactions":
            empty = self.spark.createDataFrame([], tables.LEDGER.schema)
            return ledger.transaction_rows(empty)
        return self.spark.createDataFrame([], schemas[name])

    def audit(self) -> DataFrame:
        """Latest audit row per (date, target): rows read and written, and the error."""
        rows = self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
        last = F.max(F.struct("written_at", "batch", "rows_read", "rows_written", "error"))
        return rows.groupBy("date", "target").agg(last.alias("a")).select(
            "date", "target", "a.rows_read", "a.rows_written", "a.error")

    def compact(self) -> DataFrame:
        """Rewrite every target as its merged rows; returns table_name and rows.

        All targets absorb the same batches and go live together by one pointer;
        a batch committed meanwhile waits for the next run.
        """
        ids = self.committed_batches()
        existing = [int(d.split("-")[1]) for d in fs.list_dirs(self.spark, self.compacted)
                    if d.startswith("version-")]
        version = f"version-{max(existing, default=0) + 1:05d}"
        for name in TARGETS:
            part, order = F.pmod("id", F.lit(ID_PARTS)), ["id"]
            if name == "transactions":
                part, order = F.date_format("block_timestamp", "yyyy-MM"), ["block_date", "block_hash", "hash"]
            write_sorted_partitioned(self.merged(name, ids).withColumn("part", part.cast("string")),
                                     f"{self.compacted}/{version}/{name}", ["part"], order, "errorifexists")
        fs.write_text(self.spark, f"{self.compacted}/_CURRENT", json.dumps({"version": version, "absorbed": ids}))
        counts = [self._read_version(version, name).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(name).alias("table_name"), "rows") for name in TARGETS]
        return _union(counts, None)

    def figures(self) -> DataFrame:
        """Every row of the merged targets in one form: ``target``, ``item`` (transaction hash,
        address, or bytes as hex) and, for transactions and wallets, values and counts."""
        sums = ["input_value", "input_count", "output_value", "output_count"]
        parts = [
            self.merged("transactions").select(
                F.lit("transactions").alias("target"), F.lower(F.hex("hash")).alias("item"), *sums),
            self.merged("wallets").select(F.lit("wallets").alias("target"), F.col("orig")[0].alias("item"), *sums)]
        parts += [self.merged(name).select(F.lit(name).alias("target"), F.lower(F.hex("bin")).alias("item"))
                  for name in ("witnesses", "scripts")]
        return _union(parts, None)


def _union(parts: list[DataFrame], empty: DataFrame | None) -> DataFrame:
    if not parts:
        return empty
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def run_stream(spark: SparkSession, source: str, root: str, files_per_batch: int = 1,
               path_glob: str = DAILY_FILES, available_now: bool = True,
               processing_time: str = "10 minutes"):
    """Start the ingest of the files under ``source`` that are named as ``path_glob`` says; with ``available_now``
    process what has landed and stop, otherwise poll every ``processing_time``."""
    ingest = LedgerIngest(spark, root)
    stream = (spark.readStream.schema(tables.LEDGER.schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("pathGlobFilter", path_glob)
              .parquet(source))
    writer = (stream.writeStream.foreachBatch(ingest.process_batch)
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return ingest
