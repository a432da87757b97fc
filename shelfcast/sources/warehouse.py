"""Named, versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses the table if the job fails midway, and cannot read from the
table being overwritten. Each write therefore goes to a new directory and becomes visible only
when a small commit file listing the table's current directories is written next to the data::

    <warehouse>/<table>/data/version=3/period=2025-01-01/part-....parquet
    <warehouse>/<table>/commits/3.json

A failed write has no commit file and is ignored. An application cleans up only the superseded versions
that it wrote itself, never those of an earlier application. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timezone
from itertools import islice
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.settings import Period, Settings
from shelfcast.sources.files import Folder
from shelfcast.sources.placement import TASK_COLUMN, repartition_by_sort_range
from shelfcast.sources.schemas import check_schema
from shelfcast.sources.scratch import get_checkpoint_dir
from shelfcast.sources.sizes import rebalance

logger = logging.getLogger(__name__)

PERIOD, BUCKET = "period", "bucket"

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _force_sort_within_partitions(
    rows: DataFrame, *sort_cols: Column | str
) -> DataFrame:
    """Sort within partitions, adding a no-op filter so that Spark does not optimize the sort away before a join."""
    return rows.sortWithinPartitions(*sort_cols).filter(F.spark_partition_id() >= 0)


def _parse_partition_value(folder: str) -> str:
    """Extract the partition value (period start date or bucket ID) from a directory path."""
    return folder.partition("/")[2].partition("=")[2]


def _partition_start_date(folder: str) -> date:
    return date.fromisoformat(_parse_partition_value(folder))


class TableNotFound(LookupError):
    """Raised when a table has no matching committed version."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, description and storage layout.

    Attributes:
        partition_by: A non-null date or timestamp column; the table is partitioned by its month or day.
        cluster_by: The sort order within files, which enables data skipping with Parquet statistics.
        date_grain: Overrides the warehouse's partition granularity, either ``month`` or ``day``.
        bucket_by: Columns to hash into ``n_buckets`` partitions, as an alternative to date partitioning.
        keeps_repeats: Whether the table may hold any number of duplicate rows, which writes must account for.
        comes_in_ranges: Whether writers have already applied ``repartition_by_date_range``, so no shuffle is needed.
        kept_versions: Number of versions to retain, or None for all. Two lets an in-progress read finish.
        max_pieces: Before an append, compact every partition that has at least this many fragments.
        has_attributes: Whether rows carry denormalized series attributes, so writes must colocate each series.
    """

    name: str
    description: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    date_grain: str | None = None
    bucket_by: tuple[str, ...] = ()
    n_buckets: int = 64
    keeps_repeats: bool = False
    kept_versions: int | None = 2
    max_pieces: int | None = None
    comes_in_ranges: bool = False
    has_attributes: bool = False

    @property
    def view_name(self) -> str:
        """The name of the table's SQL view."""
        return self.name.replace("/", "_")

    @property
    def partition_column(self) -> str | None:
        return PERIOD if self.partition_by else BUCKET if self.bucket_by else None

    def scoped(self, scope: str) -> TableSpec:
        """Return a copy of the spec with ``scope`` appended to its description."""
        return replace(self, description=f"{self.description} ({scope})")

    def in_ranges(self) -> TableSpec:
        """Return a copy of the spec for writers that have already applied ``repartition_by_date_range``."""
        return replace(self, comes_in_ranges=True)


@dataclass(frozen=True)
class Version:
    """Commit metadata for one write. ``folders`` lists all of the version's data, relative to the data path."""

    number: int
    label: str | None
    description: str
    written_at: str
    date_grain: str
    schema: str
    folders: list[str]

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


@dataclass(frozen=True)
class TableSlice:
    """A subset of a table's directories. Slices are pruned by directory name, without opening any files."""

    table: Table
    version: Version
    folders: Sequence[str]

    def _scan(self, schema: StructType, **options: str) -> DataFrame:
        paths = (f"{self.table.data_path}/{name}" for name in self.folders)
        return self.table.spark.read.schema(schema).options(**options).parquet(*paths)

    def rows(self) -> DataFrame:
        """Read all rows in the slice. An empty slice returns an empty DataFrame with the table's schema."""
        df = self._scan(self.version.columns)
        return df if self.folders else df.limit(0)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the slice, optionally limited to a period, with partition pruning on date filters.

        Spark cannot infer a row's partition from its date. A semi join with a calendar supplies that mapping
        without dropping rows: any downstream date filter also applies to the calendar, which prunes partitions.
        """
        table, grain = self.table, self.version.date_grain
        selected = self.within(period) if period else self
        if not (selected.folders and table.spec.partition_by):
            return selected.rows()
        df = selected._scan(
            self.version.columns.add(PERIOD, "date"), basePath=table.data_path
        )
        first, last = (
            agg_fn(map(_partition_start_date, selected.folders))
            for agg_fn in (min, max)
        )
        day = table.partition_of_row("day")
        if period:
            df = df.filter(
                F.col(PERIOD).between(first, last)
                & day.between(period.first, period.last)
            )
        else:
            days = F.explode(F.sequence(F.lit(first), F.last_day(F.lit(last)))).alias(
                "_day"
            )
            calendar = F.broadcast(table.spark.range(1, numPartitions=1).select(days))
            partition = F.trunc("_day", "month") if grain == "month" else F.col("_day")
            df = df.join(
                calendar,
                [day == F.col("_day"), F.col(PERIOD) == partition],
                "left_semi",
            )
        return df.select(*self.version.columns.names)

    def _keep(self, predicate: Callable[[str], bool]) -> TableSlice:
        return replace(self, folders=list(filter(predicate, self.folders)))

    def added(self) -> TableSlice:
        """Select the directories written by this version."""
        return self._keep(
            lambda name: name.partition("/")[0] == f"version={self.version.number}"
        )

    def earlier(self) -> TableSlice:
        """Select the directories carried over from previous versions."""
        return replace(
            self, folders=sorted(set(self.folders) - set(self.added().folders))
        )

    def within(self, period: Period) -> TableSlice:
        """Select the partitions that overlap a period."""
        first = (
            period.first.replace(day=1)
            if self.version.date_grain == "month"
            else period.first
        )
        return self._keep(
            lambda name: first <= _partition_start_date(name) <= period.last
        )

    def on_days(self, days: Iterable[date]) -> TableSlice:
        """Select the partitions that cover any of the given dates."""
        start_dates = {
            day.replace(day=1) if self.version.date_grain == "month" else day
            for day in days
        }
        return self._keep(lambda name: _partition_start_date(name) in start_dates)

    def beside(self, other: TableSlice) -> TableSlice:
        """Select the partitions whose dates overlap those of another slice."""
        by_month = "month" in (self.version.date_grain, other.version.date_grain)

        def get_start_date(name: str) -> date:
            return (
                _partition_start_date(name).replace(day=1)
                if by_month
                else _partition_start_date(name)
            )

        start_dates = set(map(get_start_date, other.folders))
        return self._keep(lambda name: get_start_date(name) in start_dates)

    def scattered(self, min_fragments: int) -> TableSlice:
        """Select the partitions that are fragmented across at least ``min_fragments`` writes."""
        fragment_counts = Counter(map(_parse_partition_value, self.folders))
        return self._keep(
            lambda name: fragment_counts[_parse_partition_value(name)] >= min_fragments
        )

    def around(self, rows: DataFrame) -> TableSlice:
        """Select the partitions that the given rows belong to. This triggers a Spark job over ``rows``."""
        if self.table.spec.partition_column is None or not self.folders:
            return self
        # Collects one value per partition, so the size is bounded by the date range or the bucket count.
        partitions = rows.select(
            self.table.partition_of_row(self.version.date_grain)
        ).distinct()
        partition_values = {str(row[0]) for row in partitions.collect()}
        return self._keep(lambda name: _parse_partition_value(name) in partition_values)


class Table:
    """A versioned Parquet table.

    A write may carry a label, such as a run name or a streaming batch ID. The write is skipped if a
    retained version already has that label, which makes retries after a failure idempotent.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, date_grain: str
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self.data_path, self.commits_path = f"{self.path}/data", f"{self.path}/commits"
        self._date_grain = spec.date_grain or date_grain
        self._data, self._commits = Folder(spark, self.data_path), Folder(
            spark, self.commits_path
        )

    def _committed(self) -> list[int]:
        names = (name.removesuffix(".json") for name in self._commits.names())
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)

    def history(self) -> Iterator[Version]:
        """Yield the retained committed versions, newest first."""
        for number in self._committed():
            yield Version(**json.loads(self._commits.read_text(f"{number}.json")))

    def version(self, label: str | None = None) -> Version:
        """Return the latest committed version, or the latest one with the given label."""
        for version in self.history():
            if label in (None, version.label):
                return version
        raise TableNotFound(
            f"nothing is stored at {self.path}"
            + (f" under the label {label}" if label else "")
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._committed())

    def is_as_described(self) -> bool:
        """Return whether the table exists and its latest version's description matches the spec."""
        return self.exists() and self.version().description == self.spec.description

    def has_write(self, label: str | None) -> bool:
        """Return whether a retained version has this label."""
        retained_versions = islice(self.history(), self.spec.kept_versions)
        return label is not None and any(
            version.label == label for version in retained_versions
        )

    def periods(self) -> list[date]:
        """Return the start dates of the stored partitions in ascending order."""
        return sorted(set(map(_partition_start_date, self.version().folders)))

    def partition_of_row(self, date_grain: str) -> Column:
        """Return the expression for a row's partition value: its bucket ID or period start date."""
        if self.spec.bucket_by:
            return F.pmod(F.xxhash64(*self.spec.bucket_by), F.lit(self.spec.n_buckets))
        day = F.to_date(self.spec.partition_by)
        return F.trunc(day, "month") if date_grain == "month" else day

    def contents(self, label: str | None = None) -> TableSlice:
        """Return a snapshot of the whole table at its latest version, or at a labelled one."""
        version = self.version(label)
        return TableSlice(self, version, version.folders)

    def read(self, period: Period | None = None, label: str | None = None) -> DataFrame:
        """Read the latest version, or a labelled one. A period or a downstream date filter prunes partitions."""
        return self.contents(label).read(period)

    def create_like(self, rows: DataFrame) -> Table:
        """Create an empty table with the schema of ``rows`` if the table does not exist."""
        if not self.exists():
            self._commit(self._next_number(), rows.schema, None, self._date_grain, [])
        return self

    def replace(
        self, rows: DataFrame, label: str | None = None, widen: Transform = _identity
    ) -> Table:
        """Overwrite the table with ``rows``.

        ``widen`` adds columns after the shuffle and sort, so that both steps process fewer columns. It must
        preserve the partition column and must not trigger another shuffle. Rows from ``copartition`` keep
        their partitioning, and ``widen`` drops their ``TASK_COLUMN``.
        """
        if not self.has_write(label):
            self._write(rows, label, self._date_grain, [], widen)
        return self

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        widen: Transform = _identity,
        condense: Transform = _identity,
    ) -> Table:
        """Append rows. Existing files are left untouched unless ``max_pieces`` triggers ``compact`` first."""
        if not self.create_like(widen(rows)).has_write(label):
            if self.spec.max_pieces:
                self.compact(self.spec.max_pieces, condense)
            self._amend(self.version(), rows, label, [], widen)
        return self

    def replace_period(
        self, rows: DataFrame, period: Period, label: str | None = None
    ) -> Table:
        """Overwrite the partitions that overlap a period with ``rows``, even if the label is already committed."""
        affected = self.create_like(rows).contents().within(period)
        self._amend(affected.version, rows, label, affected.folders)
        return self

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> Table:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing_rows, changes)``."""
        if not self.create_like(changes).has_write(label):
            affected = self.contents().around(changes)
            self._amend(
                affected.version,
                merge_fn(affected.rows(), changes),
                label,
                affected.folders,
            )
        return self

    def compact(self, min_fragments: int = 2, condense: Transform = _identity) -> Table:
        """Rewrite the partitions fragmented by appends, which also restores their sort order.

        All rows are preserved except those that ``condense`` drops as outdated. The latest label is carried
        over, because loads and streams use it to track their progress.
        """
        fragmented = self.contents().scattered(min_fragments)
        if fragmented.folders:
            self._amend(
                fragmented.version,
                condense(fragmented.rows()),
                fragmented.version.label,
                fragmented.folders,
            )
        return self

    def retire(self, kept_versions: int) -> None:
        """Delete this application's files that the latest ``kept_versions`` versions do not need, commits first."""
        retained_versions = list(islice(self.history(), kept_versions))
        folders = {
            name
            for version in retained_versions
            for name in (f"version={version.number}", *version.folders)
        }
        self._commits.remove_own(
            keeping={f"{version.number}.json" for version in retained_versions}
        )
        self._data.remove_own(
            keeping=folders | {name.partition("/")[0] for name in folders}
        )

    def _amend(
        self,
        version: Version,
        rows: DataFrame,
        label: str | None,
        dropped: Sequence[str],
        widen: Transform = _identity,
    ) -> None:
        """Write rows with the version's schema and date grain, carrying over its directories except ``dropped``."""

        def conform_to_schema(df: DataFrame) -> DataFrame:
            wide_df = widen(df)
            partition_cols = (
                [self.spec.partition_column] if self.spec.partition_column else []
            )
            check_schema(
                wide_df.drop(*partition_cols).schema,
                version.columns,
                f"rows for {self.path}",
            )
            return wide_df.select(*version.columns.names, *partition_cols)

        self._write(
            rows,
            label,
            version.date_grain,
            sorted(set(version.folders) - set(dropped)),
            conform_to_schema,
        )

    def _next_number(self) -> int:
        started_versions = (
            int(name.partition("=")[2])
            for name in self._data.names()
            if name.startswith("version=")
        )
        return max((0, *started_versions, *self._committed())) + 1

    def _shuffled(self, rows: DataFrame, partition_col: str) -> DataFrame:
        """Repartition rows for writing, unless the caller has already partitioned them."""
        if self.spec.comes_in_ranges or TASK_COLUMN in rows.columns:
            return rows
        if self.spec.has_attributes:
            return repartition_by_sort_range(rows, partition_col, *self.spec.cluster_by)
        return rebalance(rows, partition_col, self.spec.keeps_repeats)

    def _write(
        self,
        rows: DataFrame,
        label: str | None,
        date_grain: str,
        retained: list[str],
        widen: Transform,
    ) -> None:
        number = self._next_number()
        column = self.spec.partition_column
        version_dir = f"version={number}"
        target = Folder(self.spark, f"{self.data_path}/{version_dir}")
        if column is None:
            rows = widen(rows)
            output_df = (
                rows.sortWithinPartitions(*self.spec.cluster_by)
                if self.spec.cluster_by
                else rows
            )
            output_df.write.parquet(target.path)
            written = [version_dir]
        else:
            # Compute the partition value as a column; a sort would re-evaluate the expression on every comparison.
            rows = self._shuffled(
                rows.withColumn(column, self.partition_of_row(date_grain)), column
            )
            wide_df = widen(
                _force_sort_within_partitions(rows, column, *self.spec.cluster_by)
            )
            # Spark skips this second sort if ``widen`` preserved the ordering.
            wide_df.sortWithinPartitions(
                column, *self.spec.cluster_by
            ).write.partitionBy(column).parquet(target.path)
            rows = wide_df.drop(column)
            written = [
                f"{version_dir}/{entry}"
                for entry in sorted(target.names())
                if entry.startswith(column)
            ]
            if column == PERIOD and not retained + written:
                # Plain SQL readers infer the schema from a data file, so even an empty table needs one.
                rows.limit(0).write.parquet(f"{target.path}/{PERIOD}=1970-01-01")
        self._data.note_own(version_dir, *written)
        self._commit(number, rows.schema, label, date_grain, retained + written)

    def _commit(
        self,
        number: int,
        schema: StructType,
        label: str | None,
        date_grain: str,
        folders: list[str],
    ) -> None:
        now = datetime.now(timezone.utc).isoformat()
        version = Version(
            number,
            label,
            self.spec.description,
            now,
            date_grain,
            schema.json(),
            folders,
        )
        self._commits.write_text(f"{number}.json", json.dumps(asdict(version)))
        self._commits.note_own(f"{number}.json")
        if self.spec.kept_versions and number > self.spec.kept_versions:
            self.retire(self.spec.kept_versions)


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str, date_grain: str = "month"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.date_grain = date_grain

    @classmethod
    def open(cls, spark: SparkSession, settings: Settings) -> Warehouse:
        """Open the configured warehouse, or a new one under the cluster's shared checkpoint directory."""
        root = (
            settings.warehouse_dir
            or f"{get_checkpoint_dir(spark)}/shelfcast-warehouse-{uuid4().hex}"
        )
        logger.info("tables are stored in %s", root)
        return cls(spark, root, settings.date_grain)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for a spec, whether or not it exists yet."""
        return Table(self.spark, self.root, spec, self.date_grain)

    def stored(self, specs: Iterable[TableSpec]) -> list[Table]:
        """Return the tables in ``specs`` that exist."""
        return [table for table in map(self.table, specs) if table.exists()]

    def create_views(self, specs: Iterable[TableSpec]) -> None:
        """Register the latest version of each existing table as a temporary view under its ``view_name``."""
        for table in self.stored(specs):
            table.read().createOrReplaceTempView(table.spec.view_name)
