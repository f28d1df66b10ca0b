"""The daily run of landed files, the same for a batch of files, a stream and raw CSV files.

Steps for a file, in this order: its cleansed rows and its rejects are written, the staging table is
replaced and checked as read back, star and marts are built and published together, the file moves
to the archive, and the finished run is logged. A failed check ends the run before anything is built;
the file then stays in landing. Every step replaces what an interrupted run of the same file left
behind, so a run can be repeated after a stop at any point.

Files that have landed together take each step together: every file's rows are staged, checked and
built apart from those of the others, but in the same Spark jobs, so their number doesn't grow with
that of the files. Tables end up as if one file had run after the other.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.dates import timestamp_lit
from tunestack.operators import quality
from tunestack.plans import checks, feed, pipeline
from tunestack.plans.schema import FEED_COLUMNS
from tunestack.sources.landing import archive_landed, path_exists, read_landed
from tunestack.sources.sinks import Release, Warehouse, write_partitions_by_file

FILE_SCHEMA = "drop_file string, run_date date, landed_at timestamp"
#: Columns of a landed file's records.
RECORD_SCHEMA = ", ".join(["drop_file string", "line_no bigint", *[f"{c} string" for c in FEED_COLUMNS]])
REJECT_LINEAGE = ("run_date", "drop_file", "line_no", "raw_record")
GATE_COUNTS = ("null_track_ids", "duplicate_track_ids", "invalid_duration", "invalid_popularity", "invalid_danceability")
BUILT_COUNTS = ("artists", "albums", "fact_rows")
LOG_SCHEMA = (
    FILE_SCHEMA + ", run_id string, status string, total_rows bigint, malformed_rows bigint, valid_rows bigint, "
    "rejected_rows bigint, " + ", ".join(f"{c} bigint" for c in GATE_COUNTS) + ", first_failed_check string, "
    + ", ".join(f"{c} bigint" for c in BUILT_COUNTS)
)
REFUSED, FAILED, BUILT = "refused", "failed", "built"


@dataclass(frozen=True)
class Areas:
    """Folders of a daily run. ``log`` gets one row for each finished run of a file."""

    landing: str
    cleansed: str
    rejected: str
    archive: str
    log: str

    @classmethod
    def below(cls, root: str) -> "Areas":
        return cls(*[f"{root}/{name}" for name in ("landing", "cleansed", "rejected", "archive", "log")])


@dataclass(frozen=True)
class LandedFile:
    drop_file: str
    run_date: _dt.date | None
    landed_at: _dt.datetime | None


@dataclass(frozen=True)
class Batch:
    """Landed files in the order of their runs, with the verdicts on their records.

    ``malformed`` holds records that couldn't be read (drop_file, line_no, raw_record, error_reason).
    """

    files: Sequence[LandedFile]
    validated: DataFrame
    malformed: DataFrame | None = None

    @property
    def drop_file(self) -> str:
        """The first file, by which a batch is known."""
        return self.files[0].drop_file


def finished_runs(spark: SparkSession, areas: Areas) -> DataFrame:
    """One row for each finished run of a file; a file that was processed twice has two."""
    return spark.read.schema(LOG_SCHEMA).json(areas.log) if path_exists(spark, areas.log) else spark.createDataFrame([], LOG_SCHEMA)


@dataclass
class DailyRun:
    """Runs landed files in their order into a warehouse.

    ``unique_key`` names the columns that no two staged rows of a file may share, see :func:`checks.staging_checks`.
    """

    warehouse: Warehouse
    areas: Areas
    run_ts: _dt.datetime
    unique_key: Sequence[str] = ("track_id",)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def run_files(self, files: Iterable[LandedFile], run_id: str = "batch") -> None:
        """Run all files in the order in which they landed.

        ``run_id`` names this call: when it is repeated after a stop, files that it had finished are left out.
        """
        done = {r["drop_file"] for r in finished_runs(self.spark, self.areas).filter(
            F.col("run_id") == run_id).select("drop_file").collect()}
        todo = sorted((f for f in files if f.drop_file not in done), key=lambda f: (f.landed_at, f.drop_file))
        if todo:
            validated = store_validated(read_landed(self.spark, self.areas.landing, self.areas.archive,
                                                    {f.drop_file: f.run_date for f in todo}, RECORD_SCHEMA), self.run_ts)
            self.run_batch(todo, run_id, Batch(todo, validated))

    def run_batch(self, files: Sequence[LandedFile], run_id: str, batch: Batch) -> None:
        """The daily run of ``files``, from their validated records to the log; those not in ``batch`` are refused."""
        before = self.built_rows()
        counts, failed, built = {}, {}, {}
        if batch.files:
            counts = self.quarantine(batch)
            staged = self.load_staging(batch)
            gate = checks.staging_checks(0, self.unique_key)
            actuals = quality.measure_checks_by(staged, "drop_file", gate)
            for file in batch.files:
                name = file.drop_file
                found = actuals.get(name, {c.name: 0 for c in gate})
                check = quality.first_failure([*gate[:-1], checks.row_count_check(counts[name]["valid_rows"])], found)
                failed[name] = check.name if check else None
                counts[name] |= {c: found[c] for c in GATE_COUNTS}
            passed = [f for f in batch.files if failed[f.drop_file] is None]
            if passed:
                built = self.build(staged, [f.drop_file for f in passed])
            for file in passed:
                self.archive(file)
        entries = []
        for file in files:
            name = file.drop_file
            status = REFUSED if name not in failed else FAILED if failed[name] else BUILT
            before = built.get(name, before)
            entries.append({"drop_file": name, "run_date": file.run_date, "landed_at": file.landed_at, "run_id": run_id, "status": status,
                            "first_failed_check": failed.get(name), **counts.get(name, {}), **before})
        self.log(entries)

    def built_rows(self) -> dict[str, int]:
        """Row counts of dimensions and fact as they are now, 0 before any build."""
        tables = [self.warehouse.table(self.warehouse.silver, t) for t in pipeline.SILVER_TABLES]
        return {c: 0 if t is None else t.count() for c, t in zip(BUILT_COUNTS, tables)}

    def quarantine(self, batch: Batch) -> dict[str, dict[str, int]]:
        """Write each file's cleansed rows and rejects, replacing those of an earlier run of it; returns their numbers by file."""
        these = F.broadcast(self.spark.createDataFrame([(f.drop_file, f.run_date) for f in batch.files], "drop_file string, run_date date"))
        rows = batch.validated.join(these, "drop_file").withColumn("raw_record", F.lit(None).cast("string"))
        bad = feed.rejected(rows, self.run_ts, REJECT_LINEAGE)
        n_malformed = {}
        if batch.malformed is not None:
            bad = bad.unionByName(batch.malformed.join(these, "drop_file").select(
                "run_date", "drop_file", "line_no", "raw_record", "error_reason",
                timestamp_lit(self.run_ts).alias("ingestion_timestamp")), allowMissingColumns=True)
            n_malformed = {r["drop_file"]: r["count"] for r in batch.malformed.groupBy("drop_file").count().collect()}
        by = ["run_date", "drop_file"]
        write_partitions_by_file(feed.cleansed(rows, ("run_date", "drop_file", "line_no")), self.areas.cleansed, by, these)
        write_partitions_by_file(bad, self.areas.rejected, by, these)
        judged = {r["drop_file"]: (r["total"], r["valid"]) for r in batch.validated.groupBy("drop_file").agg(
            F.count(F.lit(1)).alias("total"), F.count_if("is_valid").alias("valid")).collect()}
        counts = {}
        for name in (f.drop_file for f in batch.files):
            (total, valid), malformed = judged.get(name, (0, 0)), n_malformed.get(name, 0)
            counts[name] = {"total_rows": total + malformed, "malformed_rows": malformed, "valid_rows": valid, "rejected_rows": total - valid}
        return counts

    def load_staging(self, batch: Batch) -> DataFrame:
        """Load each file's typed valid rows; returns them as read back, with their ``drop_file``.

        The staging table is left with the rows of the last file.
        """
        lineage = ("drop_file",)
        staged = feed.stage(feed.cleansed(batch.validated, lineage), self.run_ts, lineage)
        release = Release(self.warehouse, "drop_file", batch.files[-1].drop_file)
        loaded = release.write(staged, self.warehouse.silver, pipeline.STAGING_TABLE)
        release.publish()
        return loaded

    def build(self, staged: DataFrame | None = None, files: Sequence[str] = ()) -> dict[str, dict[str, int]]:
        """Build star and marts of each of ``files`` from its staged rows, and publish those of the last one together.

        Returns the row counts of dimensions and fact by file. By default the staging table is built as it stands.
        """
        if staged is None:
            pipeline.publish_star(self.warehouse, self.run_ts)
            return {}
        names = F.broadcast(self.spark.createDataFrame([(f,) for f in files], "drop_file string"))
        tables = pipeline.publish_star(self.warehouse, self.run_ts, staged.join(names, "drop_file", "left_semi"), "drop_file", files[-1])
        built = {f: dict.fromkeys(BUILT_COUNTS, 0) for f in files}
        for column, table in zip(BUILT_COUNTS, pipeline.SILVER_TABLES):
            for row in tables[table].groupBy("drop_file").count().collect():
                built[row["drop_file"]][column] = row["count"]
        return built

    def archive(self, file: LandedFile) -> None:
        archive_landed(self.spark, self.areas.landing, self.areas.archive, file.drop_file, file.run_date)

    def log(self, entries: Sequence[dict[str, object]]) -> None:
        """Record finished runs; the last step, so that a run without an entry is one to repeat."""
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").json(self.areas.log)


def store_validated(rows: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Records of landed files with their verdicts, stored by validity."""
    return feed.validate_apart(rows, run_ts)
