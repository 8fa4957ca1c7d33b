"""Test statistical models using holdout metrics or independent reference fits."""

from io import BytesIO

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from tests.awkward import build_edge_case_tables
from tests.building import line, write_tables, make_death_line_rows
from tests.comparing import query_rows, read_csv_parts
from vitalgrid.functions.columns import create_literal_df
from vitalgrid.functions.recodes import AGE_BANDS
from vitalgrid.operators import classifier, kmeans
from vitalgrid.plans.research import imputation
from vitalgrid.plans.research.regression import fit_poisson, rate_ratio_regression
from vitalgrid.plans.trends.forecast import monthly_death_forecast
from vitalgrid.plans.trends.trajectories import county_trajectory_clusters

PROBABILITY_COLUMNS = ["p_8th", "p_high", "p_college", "p_grad"]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_opioid_involvement_on_held_out_months(spark, sample, tmp_path):
    scored_df = imputation.opioid_involvement_model(spark, sample, str(tmp_path))
    expected = query_rows(
        sample,
        """SELECT line_id, if(classes NOT IN ([], ['unspecified']), is_opioid, NULL) AS label,
            if(label IS NULL, 'unknown', if(month % 3 = 0, 'test', 'train')) AS role
        FROM overdoses ORDER BY line_id""",
    )
    assert [
        row.asDict() for row in sorted(scored_df.drop("probability").collect())
    ] == expected

    pdf = to_pandas(scored_df).sort_values("line_id")
    holdout = pdf[pdf.role == "test"].astype({"label": bool})
    positives = holdout.label.sum()
    negatives = (~holdout.label).sum()
    auc = (
        holdout.probability.rank()[holdout.label].mean() - (positives + 1) / 2
    ) / negatives
    assert auc >= 0.70
    assert abs(holdout.probability.mean() - holdout.label.mean()) <= 0.06
    assert pdf.probability.between(0, 1).all()

    corrected = pd.read_csv(BytesIO(read_csv_parts(tmp_path / "corrected_counts.csv")))
    corrected = corrected.corrected_deaths.sum()
    assert corrected == pytest.approx(
        pdf.label.sum() + pdf.probability[pdf.label.isna()].sum()
    )
    rescored = to_pandas(
        imputation.score_opioid_involvement(spark, sample, str(tmp_path))
    )
    assert list(rescored.sort_values("line_id").probability) == list(pdf.probability)


def test_scores_ignore_drug_codes_months_and_held_out_labels(spark, tmp_path):
    def get_distinct_scores(subdir, held_out_drug):
        lines = [
            line(contributing="T401 I10"),
            line(contributing="T424 T4019 I10", month=2),
        ]
        lines += [line(contributing="T509 I10")]
        lines += [line(contributing=f"{held_out_drug} I10", month=3)] * 9
        data = write_tables(
            tmp_path / subdir, death_lines=make_death_line_rows({2005: lines})
        )
        return set(
            to_pandas(imputation.opioid_involvement_model(spark, data)).probability
        )

    assert len(get_distinct_scores("a", "T401") | get_distinct_scores("b", "T424")) == 1


def test_classifier_converges_to_zero_gradient_or_raises(spark, monkeypatch):
    rows = [([f"a={n % 7}", f"b={n * n % 11}"], int(n % 7 > n % 5)) for n in range(400)]
    train_df = create_literal_df(spark, rows, "traits array<string>, label int")
    model = classifier.fit_classifier(train_df, 2)
    vocab = model.stages[0].vocabulary
    lr_model = model.stages[1]
    rows += [(["neutral"], 0), (["neutral"], 1)]
    design = np.array([np.isin(vocab, features) for features, _ in rows])
    weights = lr_model.coefficients.values
    errors = 1 / (1 + np.exp(-lr_model.intercept - design @ weights)) - [
        label for _, label in rows
    ]
    assert np.abs(errors @ design + weights / classifier.PRIOR_STDDEV**2).max() < 0.05

    monkeypatch.setattr(classifier, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        classifier.fit_classifier(train_df, 2)
    monkeypatch.setattr(classifier, "MAX_TRAITS", 5)
    with pytest.raises(ValueError, match="different traits"):
        classifier.fit_classifier(train_df, 2)


def test_distributed_group_effects_match_one_hot_encoded_fit(spark, monkeypatch):
    monkeypatch.setattr(classifier, "MAX_LOCAL_GROUPS", 8)
    feature_lists = ([f"a={n % 3}", f"b={n % 4}"][: 1 + n % 2] for n in range(300))
    rows = [
        (features, n % 9, n % 9 * n % 7 % 3) for n, features in enumerate(feature_lists)
    ]
    schema = "traits array<string>, fips long, label int"
    train_df = create_literal_df(spark, rows, schema)
    model = classifier.fit_classifier(train_df, 3, group="fips")
    assert model.weights.size == 3 * (6 + 2) and model.effects.dropna().count() == 9

    terms = [*model.vocabulary.to_pylist(), *range(9), "intercept"]
    rows += [(["neutral"], None, label) for label in range(3)]
    unseen = [(["a=1", "b=new"], 99, 0)]
    inputs = [[*features, fips, "intercept"] for features, fips, _ in rows + unseen]
    design = np.array(
        [[term in features for term in terms] for features in inputs], float
    )
    one_hot_labels = np.eye(3)[[label for *_, label in rows]]
    weights = np.zeros((len(terms), 3))
    l2_mask = np.array([[term != "intercept"] for term in terms])
    for _ in range(5000):
        probs = np.exp(design @ weights)
        probs /= probs.sum(axis=1, keepdims=True)
        l2_gradient = l2_mask * weights / classifier.PRIOR_STDDEV**2
        weights -= (design[:-1].T @ (probs[:-1] - one_hot_labels) + l2_gradient) / 300
    scored_df = classifier.with_probabilities(
        create_literal_df(spark, rows + unseen, schema), model
    )
    actual = [(row.fips, row.label, *row.probabilities) for row in scored_df.collect()]
    expected = [
        (*row[1:], *row_probs)
        for row, row_probs in zip(rows + unseen, probs, strict=True)
    ]
    assert actual == [pytest.approx(row, abs=1e-4) for row in expected]

    monkeypatch.setattr(classifier, "MAX_TRAITS", 5)
    with pytest.raises(ValueError, match="different traits"):
        classifier.fit_classifier(train_df, 3, group="fips")


def test_education_imputation_on_held_out_months(spark, sample):
    adults = query_rows(
        sample,
        """SELECT line_id, nullif(education, 'edu_unk') AS level,
            if(level IS NULL, 'unknown', if(month % 3 = 0, 'test', 'train')) AS role
        FROM deaths WHERE age BETWEEN 5 AND 11 ORDER BY line_id""",
    )
    pdf = to_pandas(imputation.education_imputation(spark, sample)).sort_values(
        "line_id"
    )
    expected = [list(row.values()) for row in adults if row["role"] != "train"]
    assert pdf[["line_id", "education", "role"]].to_numpy().tolist() == expected
    assert np.allclose(pdf[PROBABILITY_COLUMNS].sum(axis=1), 1) and (
        pdf[PROBABILITY_COLUMNS] >= 0
    ).all(axis=None)

    holdout = pdf[pdf.role == "test"]
    training_levels = pd.Series(
        [row["level"] for row in adults if row["role"] == "train"]
    )
    class_priors = training_levels.value_counts(normalize=True)
    label_probs = [
        getattr(row, row.education.replace("edu_", "p_"))
        for row in holdout.itertuples()
    ]
    assert (
        -np.log(label_probs).mean()
        <= 0.98 * -np.log(holdout.education.map(class_priors)).mean()
    )


def test_regression_matches_spark_glm_on_unaggregated_strata(spark, awkward):
    actual = to_pandas(rate_ratio_regression(spark, awkward)).set_index("term")
    strata = pd.DataFrame(query_rows(awkward, "SELECT * FROM strata WHERE age > 1"))
    assert "age_under1" not in actual.index and len(actual) == 16

    age_labels = strata.age.map(dict(enumerate(AGE_BANDS, start=1)))
    design = pd.get_dummies(strata.race_group).join(pd.get_dummies(age_labels))
    design = design.assign(intercept=1, year=strata.year - 2012, male=strata.sex == "M")
    design = design[actual.index]
    indicators = design.drop(columns="year")
    assert list(actual.deaths.drop("year")) == list(
        indicators.mul(strata.deaths, axis=0).sum()
    )

    train_pdf = design.assign(
        label=strata.deaths, offset=np.log(strata.persons)
    ).astype(float)
    assembler = VectorAssembler(inputCols=list(actual.index[1:]), outputCol="features")
    glm = GeneralizedLinearRegression(family="poisson", offsetCol="offset", tol=1e-10)
    model = glm.fit(assembler.transform(spark.createDataFrame(train_pdf)))
    *std_errors, intercept_std_error = model.summary.coefficientStandardErrors
    assert np.allclose(
        np.log(actual.rate_ratio), [model.intercept, *model.coefficients], atol=1e-7
    )
    assert np.allclose(
        actual.standard_error, [intercept_std_error, *std_errors], rtol=1e-6
    )


@pytest.mark.parametrize(
    ("design", "deaths"),
    [
        pytest.param([[1, 0], [1, 0]], [3, 4], id="a single year"),
        pytest.param([[1, 1], [1, 1]], [3, 4], id="only men"),
        pytest.param([[1, 0], [1, 1]], [0, 4], id="no deaths in the baseline group"),
        pytest.param(
            [[1, -2], [1, -1], [1, 0]], [0, 0, 4], id="deaths in the last year only"
        ),
    ],
)
def test_fit_poisson_returns_none_without_unique_finite_solution(design, deaths):
    exposure = np.full(len(deaths), 100.0)
    assert (
        fit_poisson(np.array(design, float), np.array(deaths, float), exposure) is None
    )


def test_fit_poisson_handles_extreme_rate_ratios():
    estimates = fit_poisson(
        np.array([[1.0, 0], [1, 1]]), np.array([1e9, 2]), np.array([1e15, 4])
    )
    assert [ratio for ratio, _ in estimates] == pytest.approx([1e-6, 5e5])


def test_trajectory_clusters_are_deterministic_and_beat_quartile_baseline(
    spark, large_sample
):
    query = """
        SELECT fips, list(ln(1 + rate) ORDER BY year) AS point FROM covered
        WHERE year IN (FROM data_years ORDER BY year DESC LIMIT 10)
        GROUP BY fips HAVING count(*) = 10 ORDER BY fips"""
    counties = query_rows(large_sample, query)
    points = np.array([row["point"] for row in counties])
    pdf = to_pandas(county_trajectory_clusters(spark, large_sample).orderBy("fips"))
    assert list(pdf.fips) == [row["fips"] for row in counties]
    assert list(pdf.cluster.unique()) == [1, 2, 3, 4]
    assert np.allclose(pdf.mean_level, points.mean(axis=1))

    centroids = np.array(
        [points[pdf.cluster == cluster].mean(axis=0) for cluster in (1, 2, 3, 4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(pdf.distance, distances[pdf.index, pdf.cluster - 1])
    assert (distances.argmin(axis=1) == pdf.cluster - 1).mean() >= 0.98
    quartiles = np.array_split(points[points.mean(axis=1).argsort()], 4)
    assert pdf.distance.sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    )
    assert to_pandas(
        county_trajectory_clusters(spark, large_sample).orderBy("fips")
    ).equals(pdf)


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, size):
    data = request.getfixturevalue(size)
    pdf = to_pandas(monthly_death_forecast(spark, data).orderBy("fips", "month"))
    query = """
        SELECT fips, year, month, deaths AS actual,
            lag(deaths) OVER (PARTITION BY fips, month ORDER BY year) AS naive
        FROM monthly QUALIFY year = max(year) OVER () ORDER BY ALL"""
    assert pdf.drop(columns="forecast").to_dict("records") == query_rows(data, query)
    sse = (pdf[["forecast", "naive"]].sub(pdf.actual, axis=0) ** 2).sum()
    assert sse.forecast <= 0.9 * sse.naive


def test_forecast_stays_bounded_across_large_year_gaps(spark, tmp_path):
    lines = {1000: [line()], 2005: [line()] * 100, 2006: [line()] * 200, 9999: [line()]}
    pdf = to_pandas(
        monthly_death_forecast(
            spark, write_tables(tmp_path, death_lines=make_death_line_rows(lines))
        )
    )
    assert 150 < pdf.forecast.sum() < 400


def test_forecast_has_no_leakage_from_target_year(spark, awkward, tmp_path):
    tables = build_edge_case_tables()
    tables["death_lines"] = [
        (*row[:3], line() if row[1] == "mort2012.txt" else row[3])
        for row in tables["death_lines"]
    ]
    baseline, modified = (
        to_pandas(monthly_death_forecast(spark, data).orderBy("fips", "month"))
        for data in (awkward, write_tables(tmp_path, **tables))
    )
    assert baseline.forecast.equals(modified.forecast) and not baseline.actual.equals(
        modified.actual
    )
    assert np.isfinite(baseline.forecast).all() and (baseline.forecast >= 0).all()


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    points_df = spark.range(9).selectExpr("id", "array(double(id)) AS point")
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans.refine_clusters(points_df, points_df.id % 2, 2, 1)
