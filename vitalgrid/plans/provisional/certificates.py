"""Maintain the current state of each certificate and link it to records in the yearly files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalgrid.functions.causes import OPIOID, PENDING
from vitalgrid.functions.columns import named
from vitalgrid.functions.fields import FIELDS, is_blank, line_digest
from vitalgrid.functions.keys import seconds_between
from vitalgrid.functions.recodes import recode
from vitalgrid.operators.notices import (
    PRECEDENCE_COLUMNS,
    build_latest_notice_aggregates,
)
from vitalgrid.operators.ordering import pair_by_rank
from vitalgrid.plans.study import Study
from vitalgrid.sources.files import SharedPath
from vitalgrid.sources.schemas import SCHEMAS
from vitalgrid.sources.tables import Data
from vitalgrid.sources.versioned import VersionedTable
from vitalgrid.sources.workspace import (
    materialize,
    resolve_output_folder,
    get_shared_folder,
)


class CertificateTable:
    """A table holding the latest notice for each certificate.

    Voids are kept as tombstones so that a late-arriving older notice cannot restore a certificate.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = SCHEMAS["death_notices"]
        aggregates = build_latest_notice_aggregates(StructType.fromDDL(schema).names)
        self._table = VersionedTable(spark, path, schema, aggregates)

    def apply(self, notices: DataFrame) -> None:
        """Upsert a batch of notices. The merge is idempotent and order-independent."""
        self._table.merge(notices)

    def read(self) -> DataFrame:
        """Return the certificates that are not void."""
        active = self._table.read().filter("kind != 'void'")
        return active.selectExpr(
            "certificate_id",
            "notice_id",
            "revision",
            "date(died_at) AS died_on",
            "line",
        )


def upsert_current_certificates(
    spark: SparkSession, data: Data, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the feed into a stored table of current certificates, batched by received_at.

    The feed is staged once, partitioned by batch, to avoid a full scan for each batch.
    """
    notices = Study(spark, data).notices
    table = CertificateTable(spark, resolve_output_folder(spark, out_dir))
    epoch_seconds = seconds_between(
        F.expr("TIMESTAMP_NTZ '1970-01-01'"), F.col("received_at")
    )
    min_epoch, max_epoch = notices.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_epoch is not None:
        batch_id = F.floor(
            (epoch_seconds - min_epoch) * batches / (max_epoch + 1 - min_epoch)
        )
        with SharedPath(spark, get_shared_folder(spark)).temporary(
            "feed"
        ) as staging_dir:
            notices.withColumn("batch", batch_id).write.parquet(
                str(staging_dir), "append", "batch"
            )
            for partition in sorted(
                staging_dir.names(), key=lambda name: (len(name), name)
            ):
                table.apply(
                    spark.read.schema(notices.schema).parquet(
                        str(staging_dir / partition)
                    )
                )
    return table.read()


def certificate_reclassifications(spark: SparkSession, data: Data) -> DataFrame:
    """Count certificates by the status of their first notice and of their current notice.

    This shows whether late opioid deaths were first reported as pending, another cause or another
    overdose. `moved` counts certificates that are counted under both notices but changed county.
    """
    study = Study(spark, data)
    rules = [
        ("kind = 'void'", "void"),
        ("NOT reports", "unusable"),
        (study.codebook.is_overdose(OPIOID), "opioid"),
        (study.codebook.is_overdose(), "other_overdose"),
        (is_blank(F.col("underlying")) | study.codebook[PENDING].matches(), "pending"),
    ]
    status = recode(rules, default="other_cause")
    classification = F.struct(
        named(status=status, fips=F.when(F.col("reports"), F.col("fips")))
    )
    transitions = (
        study.described_notices()
        .withColumn("said", classification)
        .groupBy("certificate_id")
        .agg(
            F.min_by("said", F.struct("received_at", "notice_id")).alias("first"),
            F.max_by("said", F.struct(*PRECEDENCE_COLUMNS)).alias("current"),
        )
    )
    statuses = named(
        first_status=F.col("first.status"), current_status=F.col("current.status")
    )
    return transitions.groupBy(statuses).agg(
        F.count("*").alias("certificates"),
        F.expr("count_if(first.fips != current.fips) AS moved"),
    )


def link_certificates_to_records(spark: SparkSession, data: Data) -> DataFrame:
    """Link each provisional death to at most one final record, without a shared identifier.

    Identical lines are matched first. Unmatched rows are then matched on county and the coded
    fields. Rows with the same match key are paired in ID order, which avoids a many-to-many join.
    """
    study = Study(spark, data)
    match_columns = {
        "digest": line_digest(F.col("line")),
        "fields": _concat_coded_fields(),
    }
    certificates = materialize(
        study.provisional_deaths(**match_columns).selectExpr(
            "year", "fips", *match_columns, "certificate_id AS id", "true AS is_left"
        )
    )
    years = certificates.agg(F.collect_set("year")).first()[0]
    id_columns = named(id=F.col("line_id"), is_left=F.lit(False))
    deaths = study.in_years(years).deaths()
    records = materialize(
        deaths.select("year", "fips", *named(**match_columns), *id_columns)
    )

    keys = ["year", "fips", "fields"]
    line_pairs = materialize(
        pair_by_rank(certificates.unionByName(records), [*keys, "digest"])
    )
    is_linked = F.expr("left_id IS NOT NULL AND right_id IS NOT NULL")
    unmatched = line_pairs.filter(~is_linked).selectExpr(
        *keys, "coalesce(left_id, right_id) AS id", "left_id IS NOT NULL AS is_left"
    )
    field_pairs = pair_by_rank(unmatched, keys).filter("left_id IS NOT NULL")
    return _format_links(line_pairs.filter(is_linked), "same_line").unionByName(
        _format_links(field_pairs, "same_fields")
    )


def _concat_coded_fields() -> Column:
    """Concatenate the line's raw month, sex, age, race, Hispanic origin and underlying cause."""
    month = FIELDS["month"].cut(F.col("line"))
    return F.concat_ws(" ", month, "sex", "age", "race", "hispanic", "underlying")


def _format_links(pairs: DataFrame, method: str) -> DataFrame:
    link_method = F.when(F.col("right_id").isNull(), "none").otherwise(method)
    return pairs.select(
        F.col("left_id").alias("certificate_id"),
        "year",
        "fips",
        *named(line_id=F.col("right_id"), link=link_method),
    )
