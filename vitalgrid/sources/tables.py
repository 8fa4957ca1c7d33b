"""Resolve a study's input tables and read them from Parquet or raw files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalgrid.functions.causes import (
    INTENT_PREFIX,
    OVERDOSE,
    PENDING,
    Codebook,
    CodeList,
)
from vitalgrid.functions.columns import create_literal_df
from vitalgrid.sources import lookups
from vitalgrid.sources.files import SharedPath
from vitalgrid.sources.schemas import SCHEMAS
from vitalgrid.sources.standards import ICD10_LISTS, US_STATES
from vitalgrid.sources.text_files import list_files, scan_numbered_lines, scan_records

# Code lists are inlined as literals in the query plan. All of ICD-10 has fewer than 30,000 codes.
MAX_LIST_ENTRIES = 100_000

# Maps each table name to the (path suffix, reader) of its raw format.
_RAW_FORMATS = {
    "death_lines": ("", scan_records),
    "archive_lines": ("", scan_numbered_lines),
    "states": (".csv", lookups.read_states),
    "counties": (".csv", lookups.read_counties),
    "county_population": (".csv", lookups.read_population),
    **{
        name: (".csv", partial(lookups.read_lookup, schema=SCHEMAS[name]))
        for name in (
            "cause_lists",
            "cause_list_changes",
            "county_borders",
            "county_changes",
        )
    },
}

Source = str | DataFrame


@dataclass(frozen=True)
class Locations:
    """Input locations for studies whose data is not all in one directory.

    `folder` is searched for NAME.parquet, then for the table's raw format: a directory NAME of text
    files, or NAME.csv. `tables` overrides individual tables with a path or a DataFrame.
    `code_lists` adds or replaces code lists, one CSV file each. The overdose, pending and intent
    lists are matched against the underlying cause, all others against the contributing causes.
    `multi_line` allows multi-line values in lookup files, at the cost of one task per file.
    `gzipped` allows compressed record files: mort2005.txt.gz is treated as mort2005.txt.
    """

    folder: str | None = None
    tables: Mapping[str, Source] = field(default_factory=dict)
    code_lists: Mapping[str, str] = field(default_factory=dict)
    multi_line: bool = False
    gzipped: bool = False


Data = str | Locations


class Tables:
    """Lazily loaded input tables for a study."""

    def __init__(self, spark: SparkSession, data: Data):
        self.spark = spark
        self.locations = data if isinstance(data, Locations) else Locations(str(data))
        self.locate = cache(self._locate)

    def _locate(self, name: str) -> Source | None:
        """Return the table's source path or DataFrame, or None if it is not found."""
        if name in self.locations.tables:
            return self.locations.tables[name]
        if self.locations.folder is None:
            return None
        suffixes = (
            [".parquet", _RAW_FORMATS[name][0]]
            if name in _RAW_FORMATS
            else [".parquet"]
        )
        candidate_paths = (
            f"{self.locations.folder}/{name}{suffix}" for suffix in suffixes
        )
        return next(
            (path for path in candidate_paths if SharedPath(self.spark, path).exists()),
            None,
        )

    def raw_path(self, name: str) -> str | None:
        """Return the table's path if it is provided in raw format, otherwise None."""
        source = self.locate(name)
        is_raw = isinstance(source, str) and not source.rstrip("/").endswith(".parquet")
        return source if is_raw and name in _RAW_FORMATS else None

    def read(self, name: str) -> DataFrame:
        if path := self.raw_path(name):
            suffix, read_raw = _RAW_FORMATS[name]
            options = (
                {"multi_line": self.locations.multi_line} if suffix == ".csv" else {}
            )
            if name == "death_lines":
                options["gzipped"] = self.locations.gzipped
            return read_raw(self.spark, path, **options)
        source = self.locate(name)
        if source is None:
            raise FileNotFoundError(f"no table '{name}' in {self.locations}")
        if isinstance(source, DataFrame):
            return source.to(StructType.fromDDL(SCHEMAS[name]))
        return self.spark.read.schema(SCHEMAS[name]).parquet(source)

    @cached_property
    def lines(self) -> DataFrame:
        """The death_lines table. For a raw directory, only .txt files are read."""
        if raw_dir := self.raw_path("death_lines"):
            return scan_records(
                self.spark, raw_dir, "*.txt", gzipped=self.locations.gzipped
            )
        return self.read("death_lines")

    @cached_property
    def deliveries(self) -> DataFrame:
        """file_name and loaded_at of all delivered files, not deduplicated. No lines are read."""
        if raw_dir := self.raw_path("death_lines"):
            return list_files(self.spark, raw_dir, self.locations.gzipped)
        return self.lines.select("file_name", "loaded_at")

    def with_empty_files(self, lines: DataFrame) -> DataFrame:
        """Return file_name, line and is_line, plus placeholder rows (is_line false) for raw files."""
        lines_df = lines.selectExpr("file_name", "line", "true AS is_line")
        if self.raw_path("death_lines"):
            lines_df = lines_df.union(
                self.deliveries.selectExpr("file_name", "NULL", "false")
            )
        return lines_df

    @cached_property
    def notices(self) -> DataFrame:
        return self.read("death_notices")

    @cached_property
    def counties(self) -> DataFrame:
        return self.read("counties")

    @cached_property
    def states(self) -> DataFrame:
        """The study's states table, defaulting to the US states if none is provided."""
        if self.locate("states") is None:
            return create_literal_df(self.spark, US_STATES, SCHEMAS["states"])
        return self.read("states")

    @cached_property
    def codebook(self) -> Codebook:
        """The study's code lists, defaulting to the standard ICD-10 lists without cause_lists."""
        if self.locate("cause_lists") is None:
            base_lists = ICD10_LISTS
        else:
            entries_df = self.read("cause_lists").select(
                "list_name", "cause_field", "icdcode"
            )
            base_lists = Codebook.from_entries(_collect_entries(entries_df))
        custom_lists = [
            self._read_code_list(*item) for item in self.locations.code_lists.items()
        ]
        codebook = Codebook([*base_lists, *custom_lists])
        codebook.require(*self.locations.code_lists)
        return codebook

    def amended_codebook(self) -> Codebook:
        """Return the codebook after applying each entry's latest change in cause_list_changes."""
        key_columns = ["list_name", "cause_field", "icdcode"]
        changes_df = self.read("cause_list_changes").filter(
            "action IN ('add', 'remove')"
        )
        latest_changes_df = changes_df.groupBy(key_columns).agg(
            F.expr("max_by(action, change_id) = 'add'")
        )
        is_listed = dict.fromkeys(self.codebook.entries(), True)
        is_listed |= {row[:3]: row[3] for row in _collect_entries(latest_changes_df)}
        return Codebook.from_entries(entry for entry in is_listed if is_listed[entry])

    def _read_code_list(self, name: str, path: str) -> CodeList:
        is_underlying = name in (OVERDOSE, PENDING) or name.startswith(INTENT_PREFIX)
        entries_df = lookups.read_code_set(self.spark, path, multi_line=True).select(
            "icdcode"
        )
        codes = tuple(entry.icdcode for entry in _collect_entries(entries_df))
        return CodeList(name, codes, ()) if is_underlying else CodeList(name, (), codes)


def _collect_entries(entries_df: DataFrame) -> list[Row]:
    rows = entries_df.take(MAX_LIST_ENTRIES + 1)
    if len(rows) > MAX_LIST_ENTRIES:
        rows = entries_df.distinct().take(MAX_LIST_ENTRIES + 1)
    if len(rows) > MAX_LIST_ENTRIES:
        raise ValueError(
            f"the code lists have more than {MAX_LIST_ENTRIES} different entries"
        )
    return rows
