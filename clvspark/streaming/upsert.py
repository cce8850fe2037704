"""Per-customer purchase state, kept current by merging each day's new lines.

Customers are spread over buckets by a hash of their id.  A bucket has two tables:
``invoices``, one row per customer, invoice and timestamp, and ``customers``, one row
per customer, which is what readers want.  A merge reads and rewrites only the
buckets whose customers bought something, as new folders, and then commits by one
small manifest that names the folder of every bucket and the batches merged so far:

    <root>/invoices/<version>/bucket=7/...
    <root>/customers/<version>/bucket=7/...
    <root>/manifests/000012.json

* A batch is the lines of one calendar day.  Merging it again changes nothing.
* Lines of a day that arrive later can be merged as a batch of their own, which
  adds to that day, or come with all earlier lines of the day, which they replace.
* A run that stopped resumes: what no manifest names doesn't count, and the days
  that were committed are passed over.

Folders of earlier versions stay, so that running readers keep their files.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INVOICES = "customer_id bigint, invoice string, invoice_date timestamp_ntz, value decimal(28,2)"
CUSTOMERS = ("customer_id bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz, rollup_rows bigint, "
             "value_sum decimal(28,2), total_invoices bigint")


def _day_number(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


class CustomerStateStore:
    """``buckets`` holds for a new store; an existing one keeps its number.  Take
    so many that a bucket's invoices are a few hundred megabytes."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._path(f"{self.root}/manifests"))
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(f"{self.root}/manifests")))
        committed = [n for n in names if n.endswith(".json")]
        if committed:
            text = spark.read.text(f"{self.root}/manifests/{committed[-1]}", wholetext=True).first()[0]
            self.manifest = json.loads(text)
        else:
            self.manifest = {"version": 0, "buckets": buckets, "folders": {}, "batches": []}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("customer_id"), F.lit(self.manifest["buckets"])).cast("int")

    def _read(self, table: str, schema: str, buckets: list[int] | None = None) -> DataFrame:
        """The current rows of ``table``, of all buckets or some."""
        wanted = self.manifest["folders"] if buckets is None else {str(b) for b in buckets} & self.manifest["folders"].keys()
        folders = [f"{self.root}/{table}/{self.manifest['folders'][b]}/bucket={b}" for b in sorted(wanted, key=int)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def customers(self) -> DataFrame:
        """One row per customer over all merged batches."""
        return self._read("customers", CUSTOMERS)

    def _commit(self, folder: str, buckets: list[int], batches: list[str]) -> None:
        now = self.manifest
        new = now | {"version": now["version"] + 1, "folders": now["folders"] | {str(b): folder for b in buckets}, "batches": now["batches"] + batches}
        written, target = (self._path(f"{self.root}/manifests/{name}") for name in (f"{uuid.uuid4().hex}.tmp", f"{new['version']:06d}.json"))
        out = self._fs.create(written, False)
        out.write(bytearray(json.dumps(new).encode()))
        out.close()
        if self._fs.exists(target) or not self._fs.rename(written, target):
            raise OSError(f"{target} exists: another run merged into this store")
        self.manifest = new

    def _upsert(self, rows: DataFrame, batches: list[str], whole_days: bool) -> None:
        """Merge invoice rows into the buckets of their customers."""
        touched = [b for b, in rows.select(self._bucket()).distinct().collect()]
        folder = f"{self.manifest['version'] + 1:06d}-{uuid.uuid4().hex[:8]}"
        columns = ["customer_id", "invoice", "invoice_date"]
        both = self._read("invoices", INVOICES, touched).withColumn("new", F.lit(0)).unionByName(rows.withColumn("new", F.lit(1)))
        value = F.max_by("value", "new") if whole_days else F.sum("value").cast("decimal(28,2)")
        merged = both.groupBy(*columns).agg(value.alias("value"))
        merged.withColumn("bucket", self._bucket()).write.partitionBy("bucket").parquet(f"{self.root}/invoices/{folder}")

        written = self.spark.read.schema(f"{INVOICES}, bucket int").parquet(f"{self.root}/invoices/{folder}")
        invoices = written.groupBy("bucket", "customer_id", "invoice").agg(
            F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"), F.count(F.lit(1)).alias("rows"), F.sum("value").alias("value"))
        customers = invoices.groupBy("bucket", "customer_id").agg(
            F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"), F.sum("rows").alias("rollup_rows"),
            F.sum("value").cast("decimal(28,2)").alias("value_sum"), F.count(F.lit(1)).alias("total_invoices"))
        customers.write.partitionBy("bucket").parquet(f"{self.root}/customers/{folder}")
        self._commit(folder, touched, batches)

    def merge(self, lines: DataFrame, stop_after: int | None = None, days_at_once: int = 100, name: str | None = None,
              whole_days: bool = False) -> int:
        """Merge ``lines``, one batch per calendar day, in date order.  Returns how
        many batches were new; ``stop_after`` ends the run after so many.

        The lines add to what their days hold.  With ``whole_days`` they are all
        lines of their days so far, and stand in for what was merged of them.

        A batch is known by its day and content, or by its day and ``name`` if one
        is given, as for late lines that may equal earlier ones.  A run that has
        many days to catch up with commits up to ``days_at_once`` of them together."""
        rows = lines.filter("invoice IS NOT NULL AND customer_id IS NOT NULL AND invoice_date IS NOT NULL") \
            .groupBy(F.date_format("invoice_date", "yyyyMMdd").cast("int").alias("day"), "customer_id", "invoice", "invoice_date") \
            .agg(F.sum("total_price").cast("decimal(28,2)").alias("value"), F.count(F.lit(1)).alias("lines"))
        incoming = f"{self.root}/incoming-{uuid.uuid4().hex}"
        rows.write.parquet(incoming)
        rows = self.spark.read.schema(rows.schema).parquet(incoming)
        content = F.hex(F.bit_xor(F.xxhash64("customer_id", "invoice", "invoice_date", "value", "lines")) + F.count(F.lit(1)))
        days = rows.groupBy("day").agg(content.alias("content")).orderBy("day").collect()  # one short row per day
        known = set(self.manifest["batches"])
        new = [(day, batch) for day, content in days if (batch := f"{day}-{name or content}") not in known][:stop_after]
        for i in range(0, len(new), days_at_once):
            part = new[i : i + days_at_once]
            self._upsert(rows.filter(F.col("day").isin([day for day, _ in part])).drop("day", "lines"), [batch for _, batch in part], whole_days)
        self._fs.delete(self._path(incoming), True)
        return len(new)

    def merge_day(self, day: dt.date, day_lines: DataFrame) -> bool:
        """Merge one day; False if nothing changed."""
        number = F.date_format("invoice_date", "yyyyMMdd").cast("int")
        return self.merge(day_lines.filter(number == _day_number(day))) > 0


def feed_by_day(store: CustomerStateStore, lines: DataFrame, stop_after: int | None = None) -> int:
    """Merge ``lines``, which hold all lines so far of the days they touch, one
    calendar day at a time, in date order.  Returns the number of days merged now."""
    return store.merge(lines, stop_after, whole_days=True)
