"""Session-level helpers: run timestamp resolution and shared scratch locations."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Run time used when a job is not given one: the pinned business run of the sample feed.
DEFAULT_RUN_TS = _dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

#: Spark conf key a deployment can set to inject the run timestamp (ISO-8601, UTC).
RUN_TS_CONF = "spark.tunestack.runTs"


def resolve_run_ts(spark: SparkSession, run_ts: _dt.datetime | str | None = None) -> _dt.datetime:
    """Return the run timestamp as an aware UTC datetime.

    Precedence: explicit argument, then the ``spark.tunestack.runTs`` conf, then
    :data:`DEFAULT_RUN_TS`. One value is used for the whole run so that audit columns and the
    "date in the future" rule agree across every row and every table.
    """
    value = run_ts if run_ts is not None else spark.conf.get(RUN_TS_CONF, None)
    if value is None:
        return DEFAULT_RUN_TS
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir) when the cluster names
    one. Only a local-mode session without that setting gets a fresh folder under the system
    temp dir, which is then registered as the checkpoint dir so that ``DataFrame.checkpoint``
    and our written tables share it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for this cluster"
        )
    root = tempfile.mkdtemp(prefix="tunestack-ckpt-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder path under :func:`checkpoint_root` for one run's outputs.

    The folder is not created; the first write creates it.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "materialized", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint (it survives executor loss, unlike a local
    checkpoint) but computes the rows only once and lets later readers prune columns. With
    ``partition_by``, filters on those columns become partition pruning when read back.
    """
    path = new_work_dir(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Reading with the written schema keeps partition columns' types (no type inference from paths).
    columns = ["`" + c.replace("`", "``") + "`" for c in df.columns]  # a name may hold dots
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*columns)
