"""Laws of the forest workflows on small made-up training rows."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from trendforest.jobs import labelled as labelled_jobs
from trendforest.jobs import study as jobs
from trendforest.operators import exposures, features, forest, metrics, sampling
from trendforest.plans import study
from trendforest.plans.prepare import prepare_outcome_panel
from trendforest.sources import tables
from trendforest.sources.schemas import CLASS_COLUMN, FEATURE_NAMES, TRAINING_FEATURES


def labelled_rows(spark, causes):
    """Made-up labelled rows; ``causes`` gives each cause's share of rising years."""
    rng = random.Random(5)
    rows = []
    for cause, share in causes.items():
        for i in range(150):
            rising = int(rng.random() < share)
            values = [rng.randint(0, 40) + (30 * rising if name == "pm25days" else 0) for _, name in FEATURE_NAMES]
            rows.append((cause, f"{i}, somewhere, {cause} county", rising, *values))
    return spark.createDataFrame(rows, ["cause_name", "key_id", "class", *[raw for raw, _ in FEATURE_NAMES]])


def test_cause_without_rising_years_keeps_its_row(spark):
    rows = study.compare_causes(labelled_rows(spark, {"a": 0.4, "b": 0.0}), parallelism=2)
    found = {r.cause_name: r for r in rows.collect()}
    assert found["a"].top_feature == "pm25days" and found["a"].lead > 0
    assert (found["b"].top_feature, found["b"].runner_up_feature) == tuple(TRAINING_FEATURES[:2])
    assert found["b"].labelled_rows == 150 and found["b"].top_importance == found["b"].lead == 0


def test_folds_are_stratified_and_keep_copies_together(spark):
    table = spark.range(300).select(F.col("id").alias("key"), (F.col("id") % 10 == 0).cast("double").alias("label"))
    drawn = sampling.sample_with_replacement(table, 2.0, 3)
    folds = forest.stratified_folds(drawn, 5)
    assert folds.count() == drawn.count()
    assert folds.groupBy(sampling.DRAW_ID).agg(F.countDistinct("_fold").alias("n")).where("n > 1").count() == 0
    sizes = folds.groupBy("label", "_fold").agg(F.countDistinct(sampling.DRAW_ID).alias("n")).groupBy("label")
    assert all(r.most - r.least <= 1 and r.folds == 5 for r in sizes.agg(
        F.max("n").alias("most"), F.min("n").alias("least"), F.count(F.lit(1)).alias("folds")).collect())


def test_cross_validated_study_saves_all_it_found(spark, tmp_path):
    rows = labelled_rows(spark, {"a": 0.4})
    missing = rows.limit(1).withColumn(FEATURE_NAMES[0][0], F.lit(None).cast("long")).withColumn("key_id", F.lit("gap"))
    result = study.cross_validated_study(rows.unionByName(missing), str(tmp_path), folds=3, parallelism=3)
    score = result.candidates.first()
    assert score.best and 0.5 < score.avg_auroc <= 1
    assert result.ranking.orderBy("rank").first().feature == "pm25days"
    lines = {name: [r.value for r in spark.read.text(f"{result.run_dir}/{name}").collect()]
             for name in ("rejected", "parameters", "ranking", "report", "roc")}
    assert lines["rejected"] == ["[gap]"]
    assert "[numTrees,8]" in lines["parameters"] and len(lines["parameters"]) == 6
    ranking = result.ranking.orderBy("rank").collect()
    assert lines["ranking"] == [f"({r.feature},{r.importance})" for r in ranking]
    assert lines["roc"][0] == "(0.0,0.0)" and lines["roc"][-1] == "(1.0,1.0)"
    report = ["null" if v is None else str(v) for r in result.report.orderBy("position").collect() for v in r]
    assert lines["report"][:15] == ["[" + ",".join(report[i : i + 5]) + "]" for i in range(0, 75, 5)]
    assert len(lines["report"]) == 21 and "[16,numTrees,null,null,8]" in lines["report"]


def test_rejected_rows_are_not_gathered_in_one_task(spark, tmp_path):
    scored = spark.createDataFrame([(0.0, 0.2), (1.0, 0.8)], "label double, score double")
    ranking = spark.createDataFrame([(1, "a", 1.0)], "rank int, feature string, importance double")
    parameters = spark.createDataFrame([("numTrees", "8")], "param string, value string")
    rejected = spark.range(0, 400, 1, 4).select(F.col("id").cast("string").alias("key_id"))
    out = study.write_study_outputs(str(tmp_path), ranking, scored, study.study_report(scored.withColumn("prediction", F.round("score")), 1.0), parameters, rejected)
    written = spark.read.text(f"{out}/rejected")
    assert len(written.inputFiles()) == 4
    assert {r.value for r in written.collect()} == {f"[{i}]" for i in range(400)}


def test_direct_study_measures_held_out_rows(spark, tmp_path):
    small = {**forest.DIRECT_PRESET, "numTrees": 5}
    result = study.direct_forest_study(labelled_rows(spark, {"a": 0.4}), str(tmp_path), small, sizes=[40])
    assert result.ranking.orderBy("rank").first().feature == "pm25days"
    assert metrics.auroc(result.scored).first().auroc > 0.8
    curve = [r.value for r in spark.read.text(f"{result.run_dir}/learning_curve").collect()]
    assert len(curve) == 1 and curve[0].startswith("[40,")
    assert any("numTrees" in r.value for r in spark.read.text(f"{result.run_dir}/report").collect())


def test_one_sided_rows_have_no_auroc(spark):
    rows = study.fitting_rows(study.study_inputs(labelled_rows(spark, {"a": 0.4})))
    never = rows.where("label = 0.0")
    curve = study.learning_curve(never, study.test_rows(study.study_inputs(labelled_rows(spark, {"a": 0.4}))), [10], dict(forest.STUDY_GRID[0]))
    only = curve.first()
    assert only.train_auroc is None and only.test_auroc == 0.5
    single = never.unionByName(rows.where("label = 1.0").limit(1))
    model, candidates, _ = forest.cross_validate(single, folds=3)
    assert model.numClasses == 2 and candidates.first().avg_auroc is None and candidates.first().best


def test_repeated_grid_settings_share_their_score(spark, monkeypatch):
    rows = study.fitting_rows(study.study_inputs(labelled_rows(spark, {"a": 0.4})))
    points = [("auto", 2), ("auto", 3), ("auto", 2)]
    grid = spark.createDataFrame(
        [(i, 2, depth, 2, 1, subset, "gini") for i, (subset, depth) in enumerate(points)],
        "candidate_id long, max_bins int, max_depth int, num_trees int, min_instances_per_node int, "
        "feature_subset_strategy string, impurity string",
    )
    monkeypatch.setattr(jobs, "_fitting_rows", lambda *_: rows)
    monkeypatch.setattr(jobs.tables, "read_forest_grid", lambda *_: grid)
    found = {r.candidate_id: r for r in jobs.grid_search(spark, "unused").collect()}
    assert sorted(found) == [0, 1, 2] and found[0].mean_auroc == found[2].mean_auroc
    assert all(0.5 < r.mean_auroc <= 1 and r.std_auroc >= 0 for r in found.values())


def test_learning_curve_over_given_sizes(spark):
    inputs = study.study_inputs(labelled_rows(spark, {"a": 0.4}))
    curve = study.learning_curve(study.fitting_rows(inputs), study.test_rows(inputs), [20, 60], dict(forest.STUDY_GRID[0]))
    rows = curve.orderBy("size").collect()
    assert [r["size"] for r in rows] == [20, 60]
    assert all(0 <= r[c] <= 1 for r in rows for c in ("train_auroc", "test_auroc"))


@pytest.fixture
def fitted_partitions(monkeypatch):
    """The number of partitions of every table that a forest is fitted on."""
    seen, fit = [], forest.fit
    monkeypatch.setattr(forest, "fit", lambda df, *rest: seen.append(df.rdd.getNumPartitions()) or fit(df, *rest))
    return seen


def test_points_of_the_curve_fit_few_rows_in_one_task(spark, fitted_partitions):
    inputs = study.study_inputs(labelled_rows(spark, {"a": 0.4}))
    curve = study.learning_curve(study.fitting_rows(inputs), study.test_rows(inputs), [40, 20, 40], dict(forest.STUDY_GRID[0]))
    assert sorted(r["size"] for r in curve.collect()) == [20, 40, 40] and fitted_partitions == [1, 1]


def test_grid_search_fits_few_rows_in_one_task(spark, monkeypatch, fitted_partitions):
    rows = study.fitting_rows(study.study_inputs(labelled_rows(spark, {"a": 0.4})))
    grid = spark.createDataFrame(
        [(1, 2, 2, 2, 1, "auto", "gini")],
        "candidate_id long, max_bins int, max_depth int, num_trees int, min_instances_per_node int, "
        "feature_subset_strategy string, impurity string",
    )
    monkeypatch.setattr(jobs, "_fitting_rows", lambda *_: rows)
    monkeypatch.setattr(jobs.tables, "read_forest_grid", lambda *_: grid)
    assert jobs.grid_search(spark, "unused").count() == 1 and set(fitted_partitions) == {1}


def test_rows_remember_their_node_while_a_forest_grows():
    assert forest.classifier(forest.DIRECT_PRESET).getCacheNodeIds()


def test_models_fit_the_rebalanced_rows(spark):
    assert jobs._fitting_rows(spark, data_dir("sf0.001")).count() == jobs.rebalance(spark, data_dir("sf0.001")).count()


def test_categories_ascend_with_negative_values(spark):
    rows = spark.createDataFrame([(float(i % 2 - 1), float(i)) for i in range(6)], ["a", "b"])
    found = features.categorical_features(features.assemble_features(rows, ["a", "b"]), 2, ["a", "b"]).collect()
    assert [r.categories for r in found] == [[-1.0, 0.0], []]


@pytest.mark.parametrize("centre", [0.000005, 0.5, 0.999995])
def test_approximate_auroc_of_crowded_scores(spark, centre):
    rng = random.Random(1)
    rows = []
    for _ in range(4000):
        label = float(rng.random() < 0.1)
        rows.append((1, label, min(1.0, max(0.0, centre + 1e-6 * (rng.gauss(0, 1) + 1.5 * label)))))
    scored = spark.createDataFrame(rows, ["run_id", "label", "score"])
    exact, approx = (f(scored, ["run_id"]).first().auroc for f in (metrics.auroc, metrics.approx_auroc))
    assert 0.8 < exact < 0.9 and abs(exact - approx) < 0.005


def test_quantiles_are_ordered(spark):
    rows = jobs.approx_feature_quantiles(spark, data_dir("sf0.001")).collect()
    by = {}
    for r in rows:
        by.setdefault((r[CLASS_COLUMN], r.feature), []).append((r.q, r.value))
    assert by and all([v for _, v in sorted(x)] == sorted(v for _, v in x) for x in by.values())


def test_releases_in_pieces_give_the_same_current_table(spark):
    releases = spark.read.parquet(tables.table_location(data_dir("sf0.001"), "air_quality_releases"))
    whole, _ = exposures.current_exposures(releases)
    late, _ = exposures.current_exposures(releases.filter("entry_id % 3 = 0"))
    both, _ = exposures.current_exposures(releases.filter("entry_id % 3 <> 0"), late)
    again, _ = exposures.current_exposures(releases.filter("entry_id % 2 = 0"), both)
    assert whole.count() > 0
    assert whole.exceptAll(again).count() == again.exceptAll(whole).count() == 0


def test_coverage_and_rise_shares_add_up(spark):
    coverage = labelled_jobs.exposure_panel_coverage(spark, data_dir("sf0.001")).collect()
    assert coverage and all(0 <= r.covered <= r.county_years and r.share == r.covered / r.county_years for r in coverage)
    shares = labelled_jobs.cause_rise_share_by_state(spark, data_dir("sf0.001"))
    per_cause = {r[0]: r[1] for r in shares.groupBy("cause_name").agg(F.sum("labelled_rows")).collect()}
    balance = labelled_jobs.class_balance_by_cause(spark, data_dir("sf0.001")).collect()
    assert per_cause and set(per_cause) <= {r.cause_name for r in balance}


def test_lags_shift_the_readings(spark):
    clean, _ = exposures.clean_exposures(tables.read_air_quality(spark, data_dir("sf0.001")))
    panel = prepare_outcome_panel(tables.read_mortality(spark, data_dir("sf0.001")))
    rows = {r.lag: r for r in study.lagged_exposure_study(clean, panel, lags=[0, 2, 99]).collect()}
    assert rows[0].labelled_rows == jobs._training(spark, data_dir("sf0.001")).count() and rows[99].labelled_rows == 0
    assert 0 < rows[2].rising < rows[2].labelled_rows and rows[99].auroc is None
    assert all(rows[lag].auroc is None or 0 <= rows[lag].auroc <= 1 for lag in (0, 2))
