"""Impute missing death certificate fields with classifiers trained on records that report them."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.causes import (
    OPIOID,
    OVERDOSE,
    CodeList,
    contains_any,
    mentions,
)
from vitalgrid.functions.columns import named
from vitalgrid.functions.keys import STATE_YEAR_KEYS, state_code
from vitalgrid.functions.recodes import (
    recode,
    recode_education,
    recode_race_group,
    recode_sex,
)
from vitalgrid.operators.classifier import fit_classifier, traits, with_probabilities
from vitalgrid.plans.study import Study
from vitalgrid.sources.files import SharedPath
from vitalgrid.sources.stored import write_panel_csv
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize, resolve_output_folder

# Deaths in these months are held out from training for model evaluation.
TEST_MONTHS = (3, 6, 9, 12)

KNOWN_LEVELS = ("edu_8th", "edu_high", "edu_college", "edu_grad")

MODELS_FOLDER = "models"
CORRECTED_COUNTS_FILE = "corrected_counts.csv"


def opioid_involvement_model(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Train an opioid involvement classifier and score all overdoses, including unlabeled ones.

    Saves the model as a new version and writes opioid death counts per state and year, corrected
    with the predicted probabilities of the deaths that specify no drug.
    """
    output_path = SharedPath(spark, resolve_output_folder(spark, out_dir))
    features_df = materialize(_build_overdose_features(Study(spark, data)))
    train_df = features_df.filter("role = 'train'").selectExpr(
        "traits", "int(label) AS label"
    )
    model = fit_classifier(train_df, classes=2)
    model.save(str((output_path / MODELS_FOLDER).next_numbered()))

    scored_df = materialize(_score(features_df, model))
    corrected_df = scored_df.groupBy(STATE_YEAR_KEYS).agg(
        F.count_if("label").alias("certified_deaths"),
        F.expr("count_if(label IS NULL) AS unspecified_deaths"),
        F.expr("sum(coalesce(double(label), probability)) AS corrected_deaths"),
    )
    write_panel_csv(
        corrected_df.orderBy(STATE_YEAR_KEYS), str(output_path / CORRECTED_COUNTS_FILE)
    )
    return scored_df.drop(*STATE_YEAR_KEYS)


def score_opioid_involvement(
    spark: SparkSession, data: Data, model_dir: str
) -> DataFrame:
    """Score new data with the latest model saved by `opioid_involvement_model`."""
    models_path = SharedPath(spark, model_dir) / MODELS_FOLDER
    if not models_path.names():
        raise FileNotFoundError(f"no model in {models_path}")
    model = PipelineModel.load(str(models_path / models_path.names()[-1]))
    return _score(_build_overdose_features(Study(spark, data)), model).drop(
        *STATE_YEAR_KEYS
    )


def education_imputation(spark: SparkSession, data: Data) -> DataFrame:
    """Predict education level probabilities for adults with unknown education or in the test split."""
    study = Study(spark, data)
    education = recode_education(F.col("edu89"), F.col("edu03"))
    features = _build_person_features(underlying=F.substring("underlying", 1, 3))
    adults_df = materialize(
        study.deaths()
        .filter("age BETWEEN 5 AND 11")
        .withColumn("education", F.nullif(education, F.lit("edu_unk")))
        .withColumn("county", F.col("fips"))
        .select(
            "line_id",
            _assign_split("education"),
            "education",
            "county",
            features.alias("traits"),
        )
    )
    label_index = F.array_position(F.lit(list(KNOWN_LEVELS)), F.col("education")) - 1
    train_df = adults_df.filter("role = 'train'").withColumn("label", label_index)
    model = fit_classifier(train_df, len(KNOWN_LEVELS), group="county")
    probability_cols = [
        F.col("probabilities")[index].alias(name.replace("edu_", "p_"))
        for index, name in enumerate(KNOWN_LEVELS)
    ]
    scored_df = with_probabilities(adults_df.filter("role != 'train'"), model)
    return scored_df.select("line_id", "role", "education", *probability_cols)


def _build_overdose_features(study: Study) -> DataFrame:
    """Return each overdose with its features and label, which is null if no drug is specified.

    Drug codes are excluded from the contributing-cause features to prevent label leakage.
    """
    drug_codes = CodeList.union("drugs", study.codebook.drug_classes).codes
    non_drug_codes = F.filter(
        mentions(F.col("contributing")), lambda c: ~contains_any(c, drug_codes)
    )
    person_features = _build_person_features(
        education=recode_education(F.col("edu89"), F.col("edu03")),
        underlying=F.col("underlying"),
    )
    label = F.when(
        study.codebook.named_drugs.matches(), study.codebook[OPIOID].matches()
    )
    return (
        study.deaths(OVERDOSE)
        .select(
            "*", *named(label=label, traits=F.concat(person_features, non_drug_codes))
        )
        .select(
            "line_id", _assign_split("label"), "label", state_code(), "year", "traits"
        )
    )


def _score(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    scored_df = with_probabilities(features_df, model)
    return scored_df.withColumn("probability", F.col("probabilities")[1]).drop(
        "probabilities"
    )


def _build_person_features(**extra_features: Column) -> Column:
    return traits(
        year=F.col("year"),
        state=F.col("state_fips"),
        sex=recode_sex(F.col("sex")),
        age=F.col("age"),
        race_group=recode_race_group(F.col("race"), F.col("hispanic")),
        **extra_features,
    )


def _assign_split(label_col: str) -> Column:
    rules = [
        (F.col(label_col).isNull(), "unknown"),
        (F.col("month").isin(*TEST_MONTHS), "test"),
    ]
    return recode(rules, default="train").alias("role")
