"""Output tables with atomic replace and upsert on plain shared storage.

Every write goes to a new `commit=...` folder and becomes visible once its `_COMMITTED` marker is
created. An interrupted write therefore leaves the table unchanged, a job may read the table it is
writing, and nothing is overwritten.

An upsert writes only its input rows; readers deduplicate by key (merge-on-read). To keep the
number of folders small, every 16th upsert also compacts the previous 15, every 256th the previous
255, and so on. A process deletes only superseded folders that it wrote itself;
`Table.superseded` lists the rest for a retention policy.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwright.distributed.skew import broadcast_if_small, build_skewed_key_filter
from tickwright.functions.clock import SECOND_US, floor_to_multiple
from tickwright.sources import files

MERGE_FAN_IN = 16
MAX_ROWS_PER_FILE = 2_000_000
# Small Parquet pages for tables that serve point lookups.
LOOKUP_PAGE_ROWS = 128

_COMMIT_MARKER = "_COMMITTED"
# A filtered read pushes down at most this many time ranges, each made of `_SLOT_US` slots.
_MAX_FILTER_RANGES = 32
_SLOT_US = 10 * SECOND_US
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreNullFields": "false",
    },
}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    Rows are deduplicated on `key`, keeping the highest `precedence`, then the latest write. A table
    without a key keeps every row. The `partition_by` columns must be determined by the key and
    be neither null nor empty. `page_rows` sets the granularity of Parquet page skipping.
    """

    name: str
    schema: str | StructType
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    page_rows: int = 20_000

    def at(self, spark: SparkSession, folder: str) -> Table:
        """Return the table for this spec in `folder`. The table need not exist yet."""
        return Table(spark, f"{folder}/{self.name}", self)


@dataclass(frozen=True)
class _Commit:
    """A commit folder covering table versions `first` through `last`."""

    last: int
    first: int
    attempt: str

    @classmethod
    def parse(cls, name: str) -> _Commit:
        last, first, attempt = name.split("-")
        return cls(int(last), int(first), attempt)

    @property
    def name(self) -> str:
        return f"{self.last:09d}-{self.first:09d}-{self.attempt}"


class Table:
    """A stored table with one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = layout
        schema = layout.schema
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.folders())

    def folders(self) -> list[str]:
        """Return the active commit folders, oldest first."""
        return [
            _folder(self.path, commit)
            for commit in _list_active_commits(self.spark, self.path)
        ]

    def superseded(self) -> list[str]:
        """Return the commit folders that new readers no longer use."""
        active = _list_active_commits(self.spark, self.path)
        return [
            _folder(self.path, c)
            for c in _list_commits(self.spark, self.path)
            if c not in active
        ]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table as of this call.

        `matching` filters rows by a semi join on its columns, which must be determined by the key.
        Other partitions are pruned before file listing. Within the remaining ones, only pages near
        its timestamps and within the min/max range of its other columns are read.
        """
        commits = _list_active_commits(self.spark, self.path)
        needs_dedup = len(commits) > 1 and self.layout.key
        if commits and matching is not None:
            rows, partition_glob = self._narrow(commits, matching)
        else:
            rows, partition_glob = self._load(commits), ""
        rows = self._resolve(rows, commits, partition_glob) if needs_dedup else rows
        return rows.select(*self.schema.names)

    def upsert(self, rows: DataFrame, by_range: bool = False) -> None:
        """Upsert `rows`. They may contain duplicate keys only if the layout has a precedence.

        `by_range` uses one range shuffle to both deduplicate keys and cluster rows by partition. It
        scans `rows` twice beforehand, so it suits input that is materialized and cheap to read.
        """
        active = _list_active_commits(self.spark, self.path)
        version = active[-1].last + 1 if active else 1
        compaction_span = 1
        while version % (compaction_span * MERGE_FAN_IN) == 0:
            compaction_span *= MERGE_FAN_IN
        to_compact = [
            commit for commit in active if commit.first > version - compaction_span
        ]
        commit = _Commit(
            version,
            to_compact[0].first if to_compact else version,
            uuid.uuid4().hex[:8],
        )
        if to_compact:
            # Cleanup is deferred by one compaction so readers can finish with superseded folders.
            self._clear_superseded()
        self._write(rows, commit, to_compact, by_range and not to_compact)
        self._mark(commit)

    def replace(
        self, rows: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Replace the table with `rows`. `check` runs on the written data and may raise to abort.

        If the table is already a single commit with identical rows, the new copy is discarded.
        """
        active = _list_active_commits(self.spark, self.path)
        commit = _Commit(active[-1].last + 1 if active else 1, 1, uuid.uuid4().hex[:8])
        self._write(rows, commit, absorbed=[])
        if check:
            check(self._load([commit]).select(*self.schema.names))
        if len(active) == 1 and self._fingerprint(active[0]) == self._fingerprint(
            commit
        ):
            files.remove_if_owned(self.spark, _folder(self.path, commit))
        else:
            self._mark(commit)

    def shrink(self) -> None:
        """Compact a table with frequently updated keys so it does not grow with every upsert.

        To amortize the cost, the table is rewritten only once upserts exceed half its base size.
        Folders may be deleted while concurrent readers are still using them.
        """
        sizes = [files.size(self.spark, folder) for folder in self.folders()]
        if sum(sizes[1:]) > sizes[0] / 2:
            self.replace(self.read())
        self._clear_superseded()

    def _clear_superseded(self) -> None:
        for folder in self.superseded():
            files.remove_if_owned(self.spark, folder)

    def _fingerprint(self, commit: _Commit) -> tuple:
        """Return a commit's stored schema, row count and checksum."""
        folder = _folder(self.path, commit)
        if not files.glob(self.spark, f"{folder}/[!_.]*"):
            return ()
        reader = self.spark.read
        rows = (
            reader.parquet(folder)
            if self.layout.format == "parquet"
            else reader.text(folder)
        )
        checksum = F.sum(F.xxhash64(F.struct("*").cast("string")).cast("decimal(38,0)"))
        return rows.dtypes, *rows.agg(F.count("*"), checksum).first()

    def _load(self, commits: list[_Commit], partition_glob: str = "") -> DataFrame:
        """Load `commits`, restricted to partitions matching `partition_glob` if given."""
        schema = StructType(list(self.schema)).add("commit", "string")
        folders = [_folder(self.path, commit) for commit in commits]
        if partition_glob:
            folders = [
                path
                for f in folders
                for path in files.glob(self.spark, f + partition_glob)
            ]
        if not folders:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        return (
            self.spark.read.format(self.layout.format)
            .schema(schema)
            .options(basePath=self.path, **_FORMAT_OPTIONS[self.layout.format])
            .load(folders)
        )

    def _narrow(
        self, commits: list[_Commit], matching: DataFrame
    ) -> tuple[DataFrame, str]:
        """Return every version of the `matching` rows and a glob for their partitions."""
        matching = broadcast_if_small(matching.distinct())
        join_cols = matching.columns
        partition_cols = self.layout.partition_by
        timestamp_cols = [
            name for name, dtype in matching.dtypes if dtype == "timestamp"
        ]

        def collect_filter_values(name: str) -> Column:
            """Aggregate a column to its distinct time slots, partition values or min/max bounds."""
            if name in timestamp_cols:
                return F.sort_array(
                    F.collect_set(floor_to_multiple(F.unix_micros(name), _SLOT_US))
                )
            return (
                F.collect_set(name)
                if name in partition_cols
                else F.array(F.min(name), F.max(name))
            )

        filter_values = dict(
            zip(join_cols, matching.agg(*map(collect_filter_values, join_cols)).first())
        )
        partition_glob = "".join(
            f"/{name}={_partition_glob(filter_values.get(name))}"
            for name in partition_cols
        )
        rows = self._load(
            commits,
            partition_glob if filter_values.keys() & set(partition_cols) else "",
        )
        for name, values in filter_values.items():
            if name in timestamp_cols:
                rows = rows.filter(_slot_range_filter(F.col(name), values))
            elif name not in partition_cols:
                rows = rows.filter(F.col(name).between(*values))
        return rows.join(matching, join_cols, "left_semi"), partition_glob

    def _resolve(
        self, rows: DataFrame, commits: list[_Commit], partition_glob: str
    ) -> DataFrame:
        """Deduplicate by key, shuffling only the partitions written by multiple commits."""
        partition_cols = self.layout.partition_by
        if not partition_cols:
            return self._winners(rows)
        pattern = partition_glob or "".join(f"/{name}=*" for name in partition_cols)
        commit_counts = Counter(
            "/".join(
                unquote(segment.partition("=")[2])
                for segment in path.split("/")[-len(partition_cols) :]
            )
            for commit in commits
            for path in files.glob(self.spark, _folder(self.path, commit) + pattern)
        )
        if partition_glob and all(count > 1 for count in commit_counts.values()):
            return self._winners(rows)
        needs_dedup = F.concat_ws("/", *partition_cols).isin(
            [value for value in commit_counts if commit_counts[value] > 1]
        )
        return (
            rows.filter(~needs_dedup)
            .drop("commit")
            .unionByName(self._winners(rows.filter(needs_dedup)))
        )

    def _winners(self, rows: DataFrame, in_key_order: bool = False) -> DataFrame:
        # Group by the most selective key column first to speed up the aggregate's sort,
        # unless that sort order will be reused for the output files.
        key_cols = self.layout.key
        partition_cols = self.layout.partition_by
        ordered_cols = (
            [*partition_cols, *key_cols]
            if in_key_order
            else [*reversed(key_cols), *partition_cols]
        )
        group_cols = list(dict.fromkeys(ordered_cols))
        value_cols = [name for name in self.schema.names if name not in group_cols]
        if not value_cols:
            return rows.select(*group_cols).distinct()
        current_row = F.max_by(
            F.struct(*value_cols), F.struct(*self.layout.precedence, "commit")
        )
        return (
            rows.groupBy(*group_cols)
            .agg(current_row.alias("winner"))
            .select(*group_cols, "winner.*")
        )

    def _in_key_ranges(self, rows: DataFrame) -> DataFrame:
        """Repartition into balanced key ranges so each task writes to few table partitions."""
        is_skewed = build_skewed_key_filter(rows, self.layout.key)
        if is_skewed is not None:
            # Range partitioning cannot split a key, so deduplicate skewed keys before the shuffle.
            deduplicated = self._winners(rows.filter(is_skewed))
            rows = rows.filter(~is_skewed).unionByName(
                deduplicated, allowMissingColumns=True
            )
        return rows.repartitionByRange(*self.layout.partition_by, *self.layout.key)

    def _write(
        self,
        rows: DataFrame,
        commit: _Commit,
        absorbed: list[_Commit],
        by_range: bool = False,
    ) -> None:
        layout = self.layout
        commit_col = F.lit(commit.name).alias("commit")
        if by_range:
            rows = self._in_key_ranges(rows.select(*self.schema.names, commit_col))
        typed_cols = (F.col(field.name).cast(field.dataType) for field in self.schema)
        rows = rows.select(*typed_cols, commit_col)
        if absorbed:
            rows = rows.unionByName(self._load(absorbed))
        if layout.key and (absorbed or layout.precedence):
            rows = self._winners(rows, in_key_order=by_range)
        rows = rows.select(*self.schema.names)
        if layout.partition_by and not by_range:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", *layout.partition_by)
        if layout.sort_by:
            rows = rows.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
        (
            rows.write.format(layout.format)
            .partitionBy(*layout.partition_by)
            .options(
                maxRecordsPerFile=MAX_ROWS_PER_FILE, **_FORMAT_OPTIONS[layout.format]
            )
            .option("parquet.page.row.count.limit", layout.page_rows)
            .save(_folder(self.path, commit))
        )
        files.register_owned_folder(_folder(self.path, commit))

    def _mark(self, commit: _Commit) -> None:
        files.create_marker(
            self.spark, f"{_folder(self.path, commit)}/{_COMMIT_MARKER}"
        )


def publish(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table `name` in `folder` with `rows`, and read it back."""
    table = TableSpec(name, rows.schema, partition_by=partition_by).at(
        rows.sparkSession, folder
    )
    table.replace(rows)
    return table.read()


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest version of a table written by `publish`."""
    path = f"{folder}/{name}"
    commits = _list_active_commits(spark, path)
    if not commits:
        raise FileNotFoundError(f"no table has been published at {path}")
    return spark.read.parquet(_folder(path, commits[-1]))


def _partition_glob(values: list | None) -> str:
    """Return a glob for the partition `values`, or `*` if they are unspecified or need escaping."""
    if values is None or not all(
        re.fullmatch(r"[\w-]+", str(value)) for value in values
    ):
        return "*"
    return "{" + ",".join(map(str, values)) + "}"


def _slot_range_filter(time: Column, slots: list[int]) -> Column:
    """Build a predicate covering the ascending `slots`, excluding the widest gaps between them."""
    if not slots:
        return F.lit(False)
    gaps = [
        (slot + _SLOT_US, next_slot)
        for slot, next_slot in pairwise(slots)
        if slot + _SLOT_US < next_slot
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : _MAX_FILTER_RANGES - 1
    ]
    bounds_us = sorted(
        [
            slots[0],
            slots[-1] + _SLOT_US,
            *(bound for gap in widest_gaps for bound in gap),
        ]
    )
    bounds = [F.timestamp_micros(F.lit(bound)) for bound in bounds_us]
    return reduce(
        or_,
        (
            (time >= start) & (time < end)
            for start, end in zip(bounds[::2], bounds[1::2])
        ),
    )


def _folder(path: str, commit: _Commit) -> str:
    return f"{path}/commit={commit.name}"


def _list_commits(spark: SparkSession, path: str) -> list[_Commit]:
    markers = sorted(files.glob(spark, f"{path}/commit=*/{_COMMIT_MARKER}"))
    return [
        _Commit.parse(marker.split("/")[-2].removeprefix("commit="))
        for marker in markers
    ]


def _list_active_commits(spark: SparkSession, path: str) -> list[_Commit]:
    active: list[_Commit] = []
    for commit in reversed(_list_commits(spark, path)):
        if not active or commit.last < active[0].first:
            active.insert(0, commit)
    return active
