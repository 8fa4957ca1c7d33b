"""Logistic regression on categorical death record features, encoded as strings such as sex=F."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.columns import create_literal_df
from vitalgrid.operators.group_effects import GroupedModel, fit_grouped_model

# Reaching either limit raises an error instead of returning a truncated or unconverged model.
MAX_TRAITS = 2**22
MAX_ITERATIONS = 10_000

# Each iteration collects the full gradient, so above this many groups their weights are excluded.
MAX_LOCAL_GROUPS = 2**10

# Standard deviation of the Gaussian prior on each feature weight, in log odds.
PRIOR_STDDEV = 0.5

# Convergence threshold on the relative change in loss.
TOLERANCE = 1e-6


def traits(**values: Column) -> Column:
    """Build a feature array with one name=value string per keyword argument."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in values.items())
    )


def fit_classifier(
    training_df: DataFrame, classes: int, group: str | None = None
) -> PipelineModel | GroupedModel:
    """Fit a classifier on a materialized DataFrame of traits and label (a zero-based class index).

    One neutral example is added per class, so the model is valid even if a class is absent from the
    training data or the input is empty.

    `group` names an integer column to use as an additional high-cardinality feature, such as the
    county. With more than `MAX_LOCAL_GROUPS` groups, the group weights stay on the executors.
    """
    neutral_examples = [(["neutral"], label) for label in range(classes)]
    augmented_df = training_df.select(
        "traits", "label", *([group] if group else [])
    ).unionByName(
        create_literal_df(
            training_df.sparkSession,
            neutral_examples,
            "traits array<string>, label int",
        ),
        allowMissingColumns=True,
    )
    if group and training_df.select(group).distinct().count() > MAX_LOCAL_GROUPS:
        vocabulary = (
            augmented_df.select(F.explode("traits"))
            .distinct()
            .limit(MAX_TRAITS)
            .toArrow()[0]
        )
        _validate_feature_count(len(vocabulary))
        hyperparams = PRIOR_STDDEV**-2, TOLERANCE, MAX_ITERATIONS
        return fit_grouped_model(
            augmented_df,
            group,
            vocabulary.combine_chunks().sort(),
            classes,
            *hyperparams,
        )
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=MAX_TRAITS, binary=True
    )
    regression = LogisticRegression(
        regParam=1 / (PRIOR_STDDEV**2 * augmented_df.count()),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    group_stages = [_build_group_feature_transformer(group)] if group else []
    model = Pipeline(stages=[*group_stages, vectorizer, regression]).fit(augmented_df)
    regression_model = model.stages[-1]
    _validate_feature_count(regression_model.numFeatures)
    if regression_model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the fit has not converged after {MAX_ITERATIONS} iterations"
        )
    return model


def with_probabilities(
    rows: DataFrame, model: PipelineModel | GroupedModel
) -> DataFrame:
    """Replace the traits column with probabilities, an array with one entry per class."""
    scored_df = model.transform(rows)
    passthrough_cols = rows.drop("traits").columns
    return scored_df.select(
        *passthrough_cols, vector_to_array("probability").alias("probabilities")
    )


def _build_group_feature_transformer(group: str) -> SQLTransformer:
    traits_sql = (
        f"nvl2(`{group}`, array_append(traits, concat('{group}=', `{group}`)), traits)"
    )
    return SQLTransformer(
        statement=f"SELECT * EXCEPT (traits), {traits_sql} AS traits FROM __THIS__"
    )


def _validate_feature_count(count: int) -> None:
    if count >= MAX_TRAITS:
        raise ValueError(f"the deaths have {MAX_TRAITS} or more different traits")
