"""Build complete county-month panels of overdose deaths from record files and export them to CSV."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.causes import BENZO, OPIOID, OVERDOSE, matching_list_names
from vitalgrid.functions.columns import named
from vitalgrid.functions.keys import (
    COUNTY_MONTH_KEYS,
    COUNTY_YEAR_KEYS,
    make_panel_key,
    make_yearmonth,
)
from vitalgrid.functions.rates import death_rate
from vitalgrid.operators import crosstabs
from vitalgrid.operators.geography import attach_state, build_month_spine, county_years
from vitalgrid.operators.joins import cross_join_values
from vitalgrid.operators.panel import (
    union_panels,
    assemble_panel,
    conform_columns,
    count_by_month,
    explode_months,
    sort_panel,
)
from vitalgrid.operators.population import attach_population
from vitalgrid.operators.screens import validate_and_geocode
from vitalgrid.plans.study import Study
from vitalgrid.session import unless_set
from vitalgrid.sources.stored import (
    read_yearly_panels,
    store_by_year,
    write_panel_csv,
    write_yearly_panels,
)
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize, resolve_output_folder

YEARLY_FOLDER = "yearly"
COMBINED_FILE = "combined.csv"

# Maps each scheme to whether its race and ethnicity columns are mutually exclusive.
RACE_SCHEMES = {"inclusive": False, "exclusive": True}

# Writing one folder per drug class and year benefits from parallel tasks even with few rows.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


@dataclass(frozen=True)
class PanelSpec:
    """Configuration for the drug that a panel counts and the columns it includes.

    Every panel has race, Hispanic origin and age. A `detailed` panel adds sex, race by sex,
    education, state codes and population, and may include a `rate`. With `exclusive_race`,
    each death is counted in exactly one race or ethnicity column.
    """

    drug: str
    detailed: bool = True
    exclusive_race: bool = False
    rate: bool = False

    @property
    def total(self) -> str:
        return f"{self.drug}_death"

    def breakdowns(self) -> list[crosstabs.Breakdown]:
        race_ethnicity = [
            crosstabs.by_race(self.exclusive_race),
            crosstabs.by_hispanic(),
        ]
        if not self.detailed:
            return [*race_ethnicity, crosstabs.by_age("age_notstated")]
        sex = [crosstabs.by_sex(), crosstabs.by_race_sex(self.exclusive_race)]
        return [*race_ethnicity, *sex, crosstabs.by_age(), crosstabs.by_education()]


OPIOID_COUNTS = PanelSpec(OPIOID, detailed=False)
OPIOID_RATES = PanelSpec(OPIOID, rate=True)
BENZO_COUNTS = PanelSpec(BENZO)
BENZO_EXCLUSIVE = PanelSpec(BENZO, exclusive_race=True)


def build_panel(study: Study, spec: PanelSpec) -> DataFrame:
    """Build one row per county, data year and month, scanning once and shuffling only counts."""
    study.codebook.require(OVERDOSE, spec.drug)
    return _count_panel(study, spec)


def _count_panel(study: Study, spec: PanelSpec) -> DataFrame:
    """Aggregate deaths into a panel. The spine drops unknown counties without a per-record lookup."""
    deaths = validate_and_geocode(study.records(OVERDOSE, spec.drug), study.states)
    counts = crosstabs.crosstab(
        deaths, COUNTY_MONTH_KEYS, *spec.breakdowns(), total=spec.total
    )

    fips, year, month = map(F.col, COUNTY_MONTH_KEYS)
    period_keys = {"fips_bymonth": make_panel_key(fips, year, month)}
    yearly = county_years(study.counties, study.years)
    if spec.detailed:
        period_keys["yearmonth"] = make_yearmonth(year, month)
        yearly = attach_population(attach_state(yearly, study.states), study.population)
    panel = assemble_panel(build_month_spine(yearly), counts).withColumns(period_keys)
    if spec.rate:
        panel = panel.withColumn("death_rate", death_rate(spec.total, "poptot"))

    column_order = [
        *study.counties.columns,
        *COUNTY_MONTH_KEYS,
        *period_keys,
        *counts.columns,
        *panel.columns,
    ]
    return conform_columns(panel, list(dict.fromkeys(column_order)))


def publish_panel(panel: DataFrame, out_dir: str | None) -> DataFrame:
    """Write the panel by year, then combine all stored years into one sorted CSV and return them.

    The combined CSV is written outside the yearly folder so that a rerun does not read it as input.
    """
    spark = panel.sparkSession
    out_dir = resolve_output_folder(spark, out_dir)
    write_yearly_panels(panel, f"{out_dir}/{YEARLY_FOLDER}")
    stored = materialize(
        read_yearly_panels(spark, f"{out_dir}/{YEARLY_FOLDER}", panel.schema)
    )
    write_panel_csv(sort_panel(stored), f"{out_dir}/{COMBINED_FILE}")
    return stored


def opioid_county_month_panel(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish opioid overdose deaths per county-month, by race, Hispanic origin and age."""
    return publish_panel(build_panel(Study(spark, data), OPIOID_COUNTS), out_dir)


def opioid_population_rate_panel(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish the detailed county-month panel of opioid overdose deaths, with population and rate."""
    return publish_panel(build_panel(Study(spark, data), OPIOID_RATES), out_dir)


def benzo_population_panel(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish the detailed county-month panel of benzodiazepine overdose deaths, with population."""
    return publish_panel(build_panel(Study(spark, data), BENZO_COUNTS), out_dir)


def benzo_race_exclusive_panel(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish the benzodiazepine panel with race and ethnicity columns that sum to the total."""
    return publish_panel(build_panel(Study(spark, data), BENZO_EXCLUSIVE), out_dir)


def detailed_panels_on_request(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    requests: Sequence[tuple[str, str]] = (
        ("stimulant", "inclusive"),
        (OPIOID, "exclusive"),
    ),
) -> DataFrame:
    """Publish detailed panels with population and rate for the requested drugs and race schemes.

    Each request pairs a code list name with "inclusive" or "exclusive". Its panel is written to
    the folder LIST/SCHEME, with the total in LIST_death. The result unions all panels under one
    schema; the columns for the group `other` are null unless the scheme is exclusive. A code list
    that is not a drug class produces no rows or files.
    """
    if unknown_schemes := {scheme for _, scheme in requests} - RACE_SCHEMES.keys():
        raise ValueError(
            f"a race scheme is inclusive or exclusive, not {', '.join(unknown_schemes)}"
        )
    study = Study(spark, data)
    out_dir = resolve_output_folder(spark, out_dir)

    def label_panel(panel: DataFrame, spec: PanelSpec, scheme: str) -> DataFrame:
        request_columns = named(drug_class=F.lit(spec.drug), race_scheme=F.lit(scheme))
        return panel.select(*request_columns, "*").withColumnRenamed(
            spec.total, "deaths"
        )

    full_schema_spec = PanelSpec(OPIOID, exclusive_race=True, rate=True)
    panels = [
        label_panel(
            _count_panel(study, full_schema_spec), full_schema_spec, "exclusive"
        ).limit(0)
    ]
    for drug, scheme in dict.fromkeys(map(tuple, requests)):
        if study.codebook[drug].contributing:
            spec = PanelSpec(drug, exclusive_race=RACE_SCHEMES[scheme], rate=True)
            stored = publish_panel(
                _count_panel(study, spec), f"{out_dir}/{drug}/{scheme}"
            )
            panels.append(label_panel(stored, spec, scheme))
    return union_panels(*panels)


def drug_class_panels(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Store county-month deaths and rates for every drug class, partitioned by class and year.

    A death is counted in every class that it matches. All classes are computed in a single scan.
    """
    study = Study(spark, data)
    classes = study.codebook.drug_classes
    deaths = study.deaths(OVERDOSE).withColumn(
        "drug_class", F.explode(matching_list_names(classes))
    )
    class_names = [drug_class.name for drug_class in classes]
    spine = cross_join_values(
        study.populated_county_years(), "drug_class", class_names, "string"
    )
    yearly = count_by_month(deaths, spine, ["drug_class", *COUNTY_YEAR_KEYS])
    panels = explode_months(yearly.hint("rebalance", "drug_class", "year")).select(
        "drug_class",
        *COUNTY_MONTH_KEYS,
        "deaths",
        "poptot",
        death_rate("deaths", "poptot").alias("death_rate"),
    )
    with unless_set(spark, _SMALL_PARTITION_CONF):
        return store_by_year(
            panels, resolve_output_folder(spark, out_dir), within=["drug_class"]
        )
