"""Warehouse storage: versioned table folders and the append-only load audit.

Nothing is ever overwritten in place.  Each load writes its tables into a new
folder named after its batch; the audit table (Parquet, append-only) records
every table written and every batch outcome together with the folder.  A
layer's current content is what the audit names:

* a bronze table is the folder of its latest successful bronze write;
* the silver layer is the six folders of the latest batch whose batch row
  says ``success``, so readers always see six tables from one batch.

Appending audit rows is the commit point.  A run that stops before it leaves
at most unreferenced folders behind, and a rerun writes new ones, so reruns
never duplicate rows.  For SQL users, catalog tables ``bronze.<name>`` are
re-pointed at the current folders, and ``silver.<name>`` and ``gold.<name>``
are views that look up the current batch in the audit whenever they are read.

Sales lines that a stream adds between two silver loads are batches of their
own.  They belong to the silver sales table from their audit row on, until the
next full load, which reads them from the extracts. Order changes write the
sales table anew under a batch of their own, which stands in for the sales of
the last full load, and for what was streamed before it, in the same way.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.session import warehouse_root

AUDIT_SCHEMA = (
    "batch_id string, layer string, table_name string, row_count bigint, seconds double, status string, "
    "error_message string, location string, recorded_at timestamp_ntz"
)
AUDIT_COLUMNS = ("batch_id", "layer", "table_name", "row_count", "seconds", "status", "error_message")
SUCCESS, FAILED = "success", "failed"
#: Audit layer of sales lines that streams add to the silver table of this name.
STREAMED, SALES = "silver_stream", "crm_sales_details"
#: Audit layer of silver sales tables that were written anew with changed orders.
CHANGED = "silver_changes"


def new_batch_id() -> str:
    """Sortable, unique batch id: UTC time then a random suffix."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class AuditRow:
    batch_id: str
    layer: str
    table_name: str | None
    row_count: int | None
    seconds: float
    status: str
    error_message: str | None = None
    location: str | None = None


class Warehouse:
    """Folder layout and audit of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    # ----------------------------------------------------------- layout
    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit/load_audit"

    def table_folder(self, layer: str, table: str, batch_id: str) -> str:
        return f"{self.root}/{layer}/{table}/batch={batch_id}"

    # ------------------------------------------------------------ audit
    def append_audit(self, rows: list[AuditRow]) -> None:
        """Append rows to the audit table (a single Spark write of a few driver-built rows).

        Every append has a folder of its own, so loads that overlap cannot disturb each other.
        """
        recorded = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        data = [
            (r.batch_id, r.layer, r.table_name, r.row_count, float(r.seconds), r.status, r.error_message,
             r.location, recorded)
            for r in rows
        ]
        self.spark.createDataFrame(data, AUDIT_SCHEMA).coalesce(1).write.parquet(
            f"{self.audit_path}/{new_batch_id()}"
        )

    def audit(self) -> DataFrame:
        """The whole audit table (empty if nothing was loaded yet)."""
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).option("recursiveFileLookup", "true").parquet(self.audit_path)
        except Exception as exc:  # the folder does not exist before the first load
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], AUDIT_SCHEMA)
            raise

    def current_bronze(self) -> dict[str, str]:
        """Folder of each bronze table's latest successful write."""
        rows = (
            self.audit()
            .where((F.col("layer") == "bronze") & (F.col("status") == SUCCESS) & F.col("table_name").isNotNull())
            .groupBy("table_name")
            .agg(F.max_by("location", "recorded_at").alias("location"))
            .collect()
        )
        return {r["table_name"].split(".", 1)[1]: r["location"] for r in rows}

    def current_silver(self) -> tuple[str | None, dict[str, str]]:
        """Batch id and table folders of the latest successful silver batch."""
        audit = self.audit().where(F.col("layer") == "silver")
        latest = (
            audit.where(F.col("table_name").isNull() & (F.col("status") == SUCCESS))
            .agg(F.max_by("batch_id", "recorded_at").alias("batch_id"))
            .collect()
        )
        batch = latest[0]["batch_id"] if latest else None
        if batch is None:
            return None, {}
        rows = audit.where((F.col("batch_id") == batch) & F.col("table_name").isNotNull()).collect()
        folders = {r["table_name"].split(".", 1)[1]: r["location"] for r in rows}
        changed = self.audit().where((F.col("layer") == CHANGED) & (F.col("status") == SUCCESS))
        newest = changed.where(F.col("recorded_at") > max(r["recorded_at"] for r in rows)).agg(
            F.max_by("location", "recorded_at").alias("location")
        ).first()["location"]
        return batch, folders | ({SALES: newest} if newest else {})

    def streamed_sales(self, stream: str | None = None) -> list[str]:
        """Folders of streamed sales lines: those of one ``stream``, or all since the sales table was last written as a whole."""
        audit = self.audit().where(F.col("status") == SUCCESS)
        added = audit.where(F.col("layer") == STREAMED)
        if stream is not None:
            added = added.where(F.col("batch_id").startswith(f"{stream}-"))
        else:
            full = audit.where(((F.col("layer") == "silver") & F.col("table_name").isNull()) | (F.col("layer") == CHANGED))
            last = full.agg(F.max("recorded_at")).first()[0]
            added = added.where(F.col("recorded_at") > F.lit(last)) if last else added
        return [r["location"] for r in added.select("location").collect()]

    # ---------------------------------------------------------- catalog
    def register_current(self, layer: str, table: str, columns: list[str]) -> None:
        """Make ``layer.table`` a view of its rows in the layer's latest successful batch.

        The batch is looked up in the audit on each read, so the one append that commits a batch
        switches all tables of the layer together. Silver sales also hold the streamed lines since then.
        """
        latest = f"layer = '{layer}' AND table_name IS NULL AND status = '{SUCCESS}'"
        if (layer, table) == ("silver", SALES):
            latest = f"({latest} OR layer = '{CHANGED}' AND status = '{SUCCESS}')"
        current = f"array(max_by(batch_id, recorded_at) FILTER (WHERE {latest}))"
        if (layer, table) == ("silver", SALES):
            added = f"collect_list(struct(batch_id, recorded_at)) FILTER (WHERE layer = '{STREAMED}' AND status = '{SUCCESS}')"
            since = f"coalesce(max(recorded_at) FILTER (WHERE {latest}), TIMESTAMP_NTZ '1900-01-01')"
            current = f"concat({current}, transform(filter({added}, x -> x.recorded_at > {since}), x -> x.batch_id))"
        self.create_view(layer, table, f"""
            SELECT {", ".join(f"`{c}`" for c in columns)}
            FROM parquet.`{self.root}/{layer}/{table}`
            WHERE array_contains((SELECT {current} FROM parquet.`{self.audit_path}/*`), CAST(batch AS string))
        """)

    def create_view(self, layer: str, table: str, text: str) -> None:
        """Make ``layer.table`` a view, in place of an earlier view or catalog table (whose files stay)."""
        name = f"{layer}.{table}"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
        if self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType != "VIEW":
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text}")

    def register(self, layer: str, table: str, location: str, schema=None) -> None:
        """Point the catalog table ``layer.table`` at ``location`` (metadata only; no files are removed).

        Passing the written schema spares Spark a job that would read it back from the files.
        """
        if not self.spark.catalog.databaseExists(layer):
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
        self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")
        self.spark.catalog.createTable(f"{layer}.{table}", path=location, source="parquet", schema=schema)
