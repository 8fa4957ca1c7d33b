"""Streaming jobs for the provisional feed.

Results are unaffected by notice order, batch boundaries and duplicate notices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OPIOID
from vitalgrid.functions.columns import any_of, named, sums
from vitalgrid.functions.fields import FIELDS
from vitalgrid.functions.keys import COUNTY_MONTH_KEYS, seconds_between
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.notices import (
    PRECEDENCE_COLUMNS,
    build_latest_notice_aggregates,
    decode_notices,
    upsert_notices,
)
from vitalgrid.sources.tables import Data, Tables
from vitalgrid.sources.versioned import VersionedTable, latest, build_sum_aggregates
from vitalgrid.sources.workspace import materialized
from vitalgrid.streaming.running import (
    deduplicate_stream,
    merge_stream_into_table,
    run_stream,
)

LATENESS_THRESHOLD = "INTERVAL 28 DAYS"
BURST_GAP = "INTERVAL 72 HOURS"

_IDS_PER_RANGE = 2**20
_ID_RANGES = 64
_COUNT_COLUMNS = ["all_deaths", "overdose_deaths", "opioid_deaths"]


class ProvisionalCounts:
    """Maintains county-month counts and a ledger of each certificate's current contribution."""

    def __init__(self, entries_df: DataFrame, out_dir: str):
        self._spark = spark = entries_df.sparkSession
        counts_schema = entries_df.select(
            *COUNTY_MONTH_KEYS, *_COUNT_COLUMNS
        ).schema.toDDL()
        self._counts = VersionedTable(
            spark,
            f"{out_dir}/table",
            counts_schema,
            build_sum_aggregates(_COUNT_COLUMNS),
        )
        self._ledger = VersionedTable(
            spark,
            f"{out_dir}/ledger",
            entries_df.schema.toDDL(),
            build_latest_notice_aggregates(entries_df.columns),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Retract the previous contributions of the batch's certificates and add the updated ones.

        The counts must be merged before the ledger. If the stream fails between the two merges, the
        replayed batch skips the committed counts and still sees the unmodified ledger.
        """
        with materialized(batch_df, self._spark) as entries_df:
            previous_df = self._ledger_rows(
                entries_df.select("certificate_id").distinct()
            )
            retractions_df = previous_df.withColumns(
                {name: -F.col(name) for name in _COUNT_COLUMNS}
            )
            changes_df = upsert_notices(previous_df, entries_df).unionByName(
                retractions_df
            )
            self._counts.merge(
                changes_df.filter("fips IS NOT NULL").select(
                    *COUNTY_MONTH_KEYS, *_COUNT_COLUMNS
                ),
                batch_id,
            )
            self._ledger.merge(entries_df, batch_id)

    def _ledger_rows(self, ids_df: DataFrame) -> DataFrame:
        """Return the ledger rows for the certificates in `ids_df`.

        IDs are issued in order, so pushing down a few range filters skips most of the Parquet data.
        """
        id_col = F.col("certificate_id")
        bucket = F.pmod(F.floor(id_col / _IDS_PER_RANGE), F.lit(_ID_RANGES))
        id_ranges = ids_df.groupBy(bucket).agg(F.min(id_col), F.max(id_col)).collect()
        in_range = any_of(
            [id_col.between(min_id, max_id) for _, min_id, max_id in id_ranges]
        )
        return (
            self._ledger.read()
            .filter(in_range)
            .join(ids_df, "certificate_id", "left_semi")
        )

    def read(self) -> DataFrame:
        return self._counts.read().filter("all_deaths > 0")


def stream_provisional_counts(
    notices: DataFrame, data: Data, out_dir: str, poll_seconds: int | None = None
) -> DataFrame:
    """Maintain county-month counts, retracting deaths that are reassigned, recoded or voided."""
    tables = Tables(notices.sparkSession, data)
    reports_death = F.col("reports")
    count_conditions = (
        F.lit(True),
        tables.codebook.is_overdose(),
        tables.codebook.is_overdose(OPIOID),
    )
    entries_df = decode_notices(notices, tables.states, tables.counties).select(
        "certificate_id",
        *PRECEDENCE_COLUMNS,
        *(F.when(reports_death, F.col(name)).alias(name) for name in COUNTY_MONTH_KEYS),
        *(
            (reports_death & condition).cast("long").alias(name)
            for name, condition in zip(_COUNT_COLUMNS, count_conditions, strict=True)
        ),
    )
    counts = ProvisionalCounts(entries_df, out_dir)
    run_stream(entries_df.writeStream.foreachBatch(counts.apply), out_dir, poll_seconds)
    return counts.read()


def stream_weekly_notice_volume(
    notices: DataFrame, data: Data, out_dir: str, poll_seconds: int | None = None
) -> DataFrame:
    """Count distinct notices per state and week of death, by kind and lateness."""
    states_df = Tables(notices.sparkSession, data).states
    with_state_df = notices.withColumn(
        "state_abbr", FIELDS["state_abbr"].cut(F.col("line"))
    )
    count_conditions = {
        "notices": "true",
        "reports": "kind = 'report'",
        "amendments": "kind = 'amend'",
        "voids": "kind = 'void'",
        "late_notices": "is_late",
    }
    joined_df = lookup_join(
        with_state_df.filter("died_at IS NOT NULL"), states_df, ["state_abbr"], "left"
    )
    enriched_df = joined_df.selectExpr(
        "notice_id",
        "kind",
        "if(state_fips IS NULL, 'unknown', state_abbr) AS state_abbr",
        "trunc(date(died_at), 'week') AS week_start",
        f"received_at - died_at > {LATENESS_THRESHOLD} AS is_late",
    )
    keys = ["state_abbr", "week_start"]
    indicators = (
        F.expr(condition).cast("long").alias(name)
        for name, condition in count_conditions.items()
    )
    increments_df = deduplicate_stream(enriched_df).select(*keys, *indicators)
    return merge_stream_into_table(
        increments_df, build_sum_aggregates(count_conditions), out_dir, poll_seconds
    )


def stream_overdose_bursts(
    notices: DataFrame, data: Data, out_dir: str, poll_seconds: int | None = None
) -> DataFrame:
    """Detect bursts of two or more reported overdose deaths in a county with gaps of up to 72 hours.

    The stream stores one aggregate per county and day, since deaths on the same day always belong
    to the same burst. These rows are sessionized at read time, so a late-arriving death can merge
    two bursts, and a high-volume county needs at most one row per day.
    """
    tables = Tables(notices.sparkSession, data)
    decoded_df = decode_notices(notices, tables.states, tables.counties)
    overdoses_df = decoded_df.filter(F.col("reports") & tables.codebook.is_overdose())
    events_df = deduplicate_stream(
        overdoses_df.select("certificate_id", "fips", "died_at")
    ).selectExpr(
        "fips",
        "date(died_at) AS day",
        "died_at AS first_at",
        "died_at AS last_at",
        "1L AS events",
    )
    aggregates = {
        "first_at": "min(first_at)",
        "last_at": "max(last_at)",
        "events": "sum(events)",
    }
    return extract_bursts(
        merge_stream_into_table(events_df, aggregates, out_dir, poll_seconds)
    )


def extract_bursts(daily_df: DataFrame) -> DataFrame:
    """Sessionize the daily aggregates stored by `stream_overdose_bursts` into bursts."""
    county_window = Window.partitionBy("fips").orderBy("day")
    exceeds_gap = F.col("first_at") - F.lag("last_at").over(county_window) > F.expr(
        BURST_GAP
    )
    return (
        daily_df.withColumn("after_pause", exceeds_gap)
        .withColumn("burst", F.count_if("after_pause").over(county_window))
        .groupBy("fips", "burst")
        .agg(
            *named(first_day=F.min("day"), last_day=F.max("day")),
            seconds_between(F.min("first_at"), F.max("last_at")).alias("span_seconds"),
            *sums("events"),
        )
        .filter("events >= 2")
        .drop("burst")
    )


def stream_opioid_confirmation_delay(
    notices: DataFrame, data: Data, out_dir: str, poll_seconds: int | None = None
) -> DataFrame:
    """Track the delay from each certificate's first notice to its first opioid death report."""
    tables = Tables(notices.sparkSession, data)
    confirms_opioid = F.col("reports") & tables.codebook.is_overdose(OPIOID)
    aggregates = named(
        first_at=F.min("received_at"),
        confirming=F.min(
            F.when(confirms_opioid, F.struct("received_at", "notice_id", "fips"))
        ),
    )
    decoded_df = decode_notices(notices, tables.states, tables.counties)
    certificates_df = decoded_df.groupBy("certificate_id").agg(*aggregates)
    stored_df = merge_stream_into_table(
        certificates_df, latest(["first_at", "confirming"]), out_dir, poll_seconds
    )
    return extract_confirmation_delays(stored_df)


def extract_confirmation_delays(certificates_df: DataFrame) -> DataFrame:
    """Return delays for the confirmed certificates stored by `stream_opioid_confirmation_delay`."""
    return certificates_df.filter("confirming IS NOT NULL").select(
        "certificate_id",
        "confirming.notice_id",
        "confirming.fips",
        F.col("first_at").cast("date").alias("first_received_on"),
        seconds_between(F.col("first_at"), F.col("confirming.received_at")).alias(
            "wait_seconds"
        ),
    )
