"""Append-only versioned tables with branches, tags and snapshot reads.

Every write to a summary table is an append, so a version is a set of appended batches.  A
versioned table keeps two Parquet datasets:

* ``rows``: the table's columns, partitioned by line, snapshot and the declared column;
* ``log``: one event for each ref that is created, moved by an append, or dropped.

Snapshots form lines.  Main is line 0; a branch starts a line of its own with its first append
and remembers the snapshot of main that it was forked from.  So the snapshots seen from any
snapshot are the earlier ones of its line and those of main up to the fork: a range of
partitions, not a list.  An append writes its rows first and its event last; rows without an
event are never seen, and a repeated append overwrites only its own folder.  Only the latest
event of each ref reaches the driver.  The design assumes one writer per table; call
``create()`` before the first use.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.functions.numbers import cast_to_schema
from postwave.operators.ordering import cluster_for_write
from postwave.sources.tables import literal_frame

MAIN = "main"
MAIN_LINE = 0


class VersionError(ValueError):
    """A ref or snapshot that does not exist, or a name that is already taken."""


class Event(NamedTuple):
    """What happened to a ref: ``action`` is create, append or drop."""

    table_name: str
    ref_name: str
    ref_kind: str
    action: str
    snapshot_id: int | None = None
    parent_id: int | None = None
    line: int | None = None
    forked_from: int | None = None
    committed_at: dt.datetime | None = None
    added_records: int | None = None
    total_records: int = 0


LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("ref_name", T.StringType()),
    T.StructField("ref_kind", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("line", T.LongType()),
    T.StructField("forked_from", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("added_records", T.LongType()),
    T.StructField("total_records", T.LongType()),
])


def latest_events(log: DataFrame) -> DataFrame:
    """The latest event of every ref, and the highest snapshot that it ever had."""
    return (log.groupBy("table_name", "ref_name")
            .agg(F.max_by(F.struct(*LOG_SCHEMA.names), "seq").alias("event"),
                 F.max("snapshot_id").alias("highest")).select("event.*", "highest"))


class EventLog:
    """The log of one or more tables.

    Tables may share a log, so that one commit (one file) publishes snapshots of all of them
    together.  The refs' latest events are read once and then kept up to date by this
    object's own commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._heads: dict[tuple[str, str], Event] | None = None
        self._highest: dict[str, int] = {}
        self._seq = 0

    def create(self) -> None:
        """Create the log if absent (appending no events is harmless when it exists)."""
        self._write([])

    def _write(self, rows: list[tuple]) -> None:
        literal_frame(self.spark, rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path)

    def frame(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def heads(self) -> dict[tuple[str, str], Event]:
        """The latest event by table and ref name."""
        if self._heads is None:
            self._heads = {}
            for seq, *event, highest in latest_events(self.frame()).collect():
                self._note(Event(*event), highest or 0)
                self._seq = max(self._seq, seq)
        return self._heads

    def _note(self, event: Event, highest: int) -> None:
        self._heads[event.table_name, event.ref_name] = event
        self._highest[event.table_name] = max(self._highest.get(event.table_name, 0), highest)

    def next_snapshot(self, table_name: str) -> int:
        self.heads()
        return self._highest.get(table_name, 0) + 1

    def commit(self, events: list[Event]) -> None:
        """Append the events as one file."""
        self.heads()
        self._write([(self._seq + i, *event) for i, event in enumerate(events, 1)])
        self._seq += len(events)
        for event in events:
            self._note(event, event.snapshot_id or 0)


class VersionedTable:
    """A table of ``schema`` at ``root`` whose appends are snapshots on branches.

    The table keeps its events in ``<root>/log`` unless it is given a shared ``log`` and its
    ``name`` there.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_by: str | None = None, log: EventLog | None = None,
                 name: str = ""):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.rows_path = f"{root.rstrip('/')}/rows"
        self.main_path = f"{self.rows_path}/line={MAIN_LINE}"
        self.log = log or EventLog(spark, f"{root.rstrip('/')}/log")
        self.name = name

    def create(self) -> "VersionedTable":
        self.log.create()
        return self

    def head(self, ref: str) -> Event:
        """The latest event of a live ref; main exists before its first append."""
        event = self.log.heads().get((self.name, ref))
        if event is None and ref == MAIN:
            return Event(self.name, MAIN, "branch", "create", line=MAIN_LINE)
        if event is None or event.action == "drop":
            raise VersionError(f"ref {ref!r} does not exist")
        return event

    def resolve(self, ref: str) -> int | None:
        """The snapshot that a ref points at; null for an empty main."""
        return self.head(ref).snapshot_id

    # ------------------------------------------------------------ writes
    def append(self, df: DataFrame, branch: str = MAIN,
               committed_at: dt.datetime | None = None) -> Event:
        """Append ``df`` as a new snapshot on ``branch``; other refs are untouched."""
        event, _ = self.write_snapshot(df, branch, committed_at)
        self.log.commit([event])
        return event

    def write_snapshot(self, df: DataFrame, branch: str = MAIN,
                       committed_at: dt.datetime | None = None,
                       metrics: dict[str, Column] | None = None) -> tuple[Event, dict]:
        """Write the rows of a new snapshot; return the event that publishes it, and metrics.

        Nothing is visible until the event is committed to the log.  ``metrics`` maps names
        to aggregate columns, which are observed as the rows are written.
        """
        head = self.head(branch)
        if head.ref_kind != "branch":
            raise VersionError(f"{branch!r} is a tag; tags cannot be written")
        snapshot_id = self.log.next_snapshot(self.name)
        line = snapshot_id if head.line is None else head.line

        rows = cast_to_schema(df, self.schema)
        if self.partition_by:
            rows = cluster_for_write(rows, self.partition_by)
        # Observed after the shuffle, whose earlier stages may run again.
        observed = Observation(f"append-{snapshot_id}")
        writer = rows.observe(observed, F.count(F.lit(1)).alias("added"), *[
            c.alias(n) for n, c in (metrics or {}).items()]).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(f"{self.rows_path}/line={line}/snapshot_id={snapshot_id}")
        values = observed.get
        added = values.get("added") or 0
        return Event(self.name, branch, "branch", "append", snapshot_id, head.snapshot_id, line,
                     head.forked_from, committed_at or dt.datetime.now(dt.timezone.utc), added,
                     head.total_records + added), {n: values.get(n) for n in metrics or {}}

    def create_branch(self, name: str) -> None:
        """A writable ref at main's current head; fails if the name exists."""
        self._create_ref(name, "branch")

    def create_tag(self, name: str) -> None:
        """A fixed ref at main's current head; fails if the name exists."""
        self._create_ref(name, "tag")

    def _create_ref(self, name: str, kind: str) -> None:
        taken = self.log.heads().get((self.name, name))
        if name == MAIN or taken and taken.action != "drop":
            raise VersionError(f"ref {name!r} already exists")
        main = self.head(MAIN)
        self.log.commit([Event(self.name, name, kind, "create", main.snapshot_id,
                               forked_from=main.snapshot_id, total_records=main.total_records)])

    def drop_branch(self, name: str) -> None:
        """Remove a branch; its snapshots stay readable by id and through other refs."""
        head = self.head(name)
        if name == MAIN or head.ref_kind != "branch":
            raise VersionError(f"{name!r} is not a branch that can be dropped")
        self.log.commit([head._replace(action="drop")])

    # ------------------------------------------------------------ reads
    def _events(self) -> DataFrame:
        return self.log.frame().where(F.col("table_name") == self.name)

    def _appends(self) -> DataFrame:
        return self._events().where("action = 'append'")

    def _rows(self, wanted: Column) -> DataFrame:
        """Rows of the committed snapshots that ``wanted``, on line and snapshot, is true for."""
        full = T.StructType([*self.schema.fields, T.StructField("line", T.LongType()),
                             T.StructField("snapshot_id", T.LongType())])
        committed = self._appends().where(wanted).select("line", "snapshot_id")
        return (self.spark.read.schema(full).option("basePath", self.rows_path)
                .parquet(self.rows_path).where(wanted)
                .join(committed, ["line", "snapshot_id"], "left_semi").select(self.schema.names))

    def _as_of(self, event: Event) -> DataFrame:
        if event.snapshot_id is None:
            return literal_frame(self.spark, [], self.schema)
        ranges = ((event.line, event.snapshot_id), (MAIN_LINE, event.forked_from))
        return self._rows(reduce(or_, [
            (F.col("line") == line) & (F.col("snapshot_id") <= last)
            for line, last in ranges if line is not None and last is not None]))

    def _snapshot(self, snapshot_id: int) -> Event:
        found = self._appends().where(F.col("snapshot_id") == snapshot_id).first()
        if found is None:
            raise VersionError(f"snapshot {snapshot_id} does not exist")
        return Event(*found[1:])

    def read(self, ref: str = MAIN) -> DataFrame:
        """Rows as of a branch or tag head."""
        return self._as_of(self.head(ref))

    def read_snapshot(self, snapshot_id: int) -> DataFrame:
        """Rows as of a snapshot: its own rows and those of its ancestors."""
        return self._as_of(self._snapshot(snapshot_id))

    def read_snapshot_only(self, snapshot_id: int) -> DataFrame:
        """Rows added by one snapshot alone."""
        line = self._snapshot(snapshot_id).line
        return self._rows((F.col("line") == line) & (F.col("snapshot_id") == snapshot_id))

    # ------------------------------------------------------------ metadata
    def refs_frame(self) -> DataFrame:
        """Live branches and tags with the snapshot that each points at."""
        return latest_events(self._events()).where("action != 'drop'").select(
            F.col("ref_name").alias("name"), F.col("ref_kind").alias("kind"), "snapshot_id")

    def history(self) -> DataFrame:
        """Snapshots that were main's head, in commit order.

        Main only moves forward, so each of them is an ancestor of its present head.
        """
        return (self._appends().where(F.col("ref_name") == MAIN).orderBy("seq")
                .select(F.col("committed_at").alias("made_current_at"), "snapshot_id",
                        "parent_id", F.lit(True).alias("is_current_ancestor")))

    def snapshots(self) -> DataFrame:
        """Every snapshot on any branch, with a summary map."""
        return self._appends().select(
            "committed_at", "snapshot_id", "parent_id", F.col("action").alias("operation"),
            F.create_map(F.lit("added-records"), F.col("added_records").cast("string"),
                         F.lit("branch"), F.col("ref_name"),
                         F.lit("total-records"), F.col("total_records").cast("string"))
            .alias("summary"))
