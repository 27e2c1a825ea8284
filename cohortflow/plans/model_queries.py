"""Encoding, profiling, segmentation and model queries.  Each takes ``(spark, root)``.

Training rows are the feature rows whose day-3 label is observed.  Inputs that later
stages scan several times are checkpointed in the shared folder first.
"""

from __future__ import annotations


from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.ml import models as M
from cohortflow.ml.bundle import ChurnBundle, score
from cohortflow.operators import cleaning as K
from cohortflow.operators import encoding as E
from cohortflow.operators import features as FT
from cohortflow.operators import metrics as X
from cohortflow.operators import profiling as R
from cohortflow.operators import segments as G
from cohortflow.plans.common import COUNT_COLUMNS, DEMAND, cohort_rows, feature_rows, kept_rows, labels, tables
from cohortflow.session import materialize, work_dir
from cohortflow.sources import sinks

# The vocabulary fixed once for train and test, and the model's saved column list.
VOCABULARY = {"os": ["iOS", "Android", "missing"], "gender": ["male", "female", "unknown", "missing"]}
MODEL_COLUMNS = ["SignIn", "sub", "read", "purchase", "share", "unsub", "os_iOS", "os_Android", "gender_male",
                 "gender_female"]
DROP_LIST = ["favorite"]
SEGMENTS = 4
FOREST_GRID = list(range(110, 200, 10))
SPLIT_SEED = 2
# Forests grow with the rows they are fitted on, and are built on Spark's driver: about as many are used at most.
MOST_FITTED = 1_000_000


def training_rows(t, kept: DataFrame | None = None) -> DataFrame:
    """Feature rows (filled) whose day-3 label is observed, with ``y``."""
    feats = K.fill_defaults(feature_rows(t, kept))
    lab = labels(t, 3).filter("observed").select(*KEY, "y")
    return feats.join(lab, KEY, "inner")


def split_rows(t, kept: DataFrame | None = None) -> DataFrame:
    return E.train_test_split(training_rows(t, kept), seed=SPLIT_SEED, test_share=0.3)


def scaled_rows(t) -> tuple[DataFrame, dict]:
    """Split rows with the seven counts scaled to the train range (checkpointed)."""
    rows = materialize(split_rows(t).select(*KEY, "y", "split", *COUNT_COLUMNS).orderBy(*KEY))
    return E.minmax_scale(rows, COUNT_COLUMNS, fit_on=rows.filter(F.col("split") == "train"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(tables(spark, root)).select(*KEY, "y", "split")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return scaled_rows(tables(spark, root))[0].select(*KEY, "split", *COUNT_COLUMNS)


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    rows = materialize(training_rows(tables(spark, root)).select(*KEY, "y"))
    return E.balanced_class_weights(rows)


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    return E.one_hot(K.fill_defaults(feature_rows(tables(spark, root))), VOCABULARY)


def aligned_rows(t) -> DataFrame:
    filled = K.fill_defaults(feature_rows(t))
    return E.one_hot(filled, VOCABULARY, keep=filled.columns)


def align_columns(spark: SparkSession, root: str) -> DataFrame:
    return E.align_columns(aligned_rows(tables(spark, root)), MODEL_COLUMNS)


def select_features(spark: SparkSession, root: str, drop=None) -> DataFrame:
    """The kept columns of the saved list plus ``favorite``, in input order, with their
    position and whether each is a one-hot indicator; derived from the plan's schema."""
    drop = DROP_LIST if drop is None else drop
    frame = E.align_columns(aligned_rows(tables(spark, root)), MODEL_COLUMNS + ["favorite"], keep=[])
    indicators = set(E.indicator_columns(VOCABULARY))
    kept = [c for c in frame.columns if c not in drop]
    rows = [(c, i + 1, c in indicators) for i, c in enumerate(kept)]
    schema = "column_name string, position int, is_indicator boolean"
    return spark.createDataFrame(rows, schema)


def scaling_check(spark: SparkSession, root: str) -> DataFrame:
    scaled, _ = scaled_rows(tables(spark, root))
    return E.scaling_check(scaled, COUNT_COLUMNS)


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return R.numeric_profile(FT.demand_counts(cohort_rows(t), t.app_events), DEMAND)


def categorical_profile(spark: SparkSession, root: str) -> DataFrame:
    rows = K.fill_defaults(feature_rows(tables(spark, root)))
    return R.categorical_profile(rows, ["os", "city", "gender", "status", "fromchannel"])


def collinearity_screen(spark: SparkSession, root: str) -> DataFrame:
    return R.correlation_pairs(split_rows(tables(spark, root)), COUNT_COLUMNS, 0.6)


def chi2_rank(spark: SparkSession, root: str) -> DataFrame:
    return R.chi2_rank(training_rows(tables(spark, root)), COUNT_COLUMNS, "y")


def tree_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance from a forest of randomized trees grown on all train rows
    (no bootstrap), the closest MLlib estimator to an extra-trees ensemble."""
    scaled, _ = scaled_rows(tables(spark, root))
    train = M.assemble(M.bounded_rows(scaled.filter(F.col("split") == "train"), MOST_FITTED), COUNT_COLUMNS)
    model = M.forest(100, weight=None, seed=0, bootstrap=False).setFeatureSubsetStrategy("sqrt").fit(train)
    imp = sorted(M.feature_importances(model, COUNT_COLUMNS), key=lambda r: (-r[1], r[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(imp)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    scaled, _ = scaled_rows(tables(spark, root))
    train = scaled.filter(F.col("split") == "train")
    return G.pca_apply(train, G.fit_pca(train, COUNT_COLUMNS, 3))


def kmeans_sweep(spark: SparkSession, root: str, ks=range(1, 20), restarts: int = 10) -> DataFrame:
    scaled, _ = scaled_rows(tables(spark, root))
    train = materialize(scaled.filter(F.col("split") == "train").select(*COUNT_COLUMNS))
    rows = [(k, c, -c) for k, c in G.kmeans_sweep(train, COUNT_COLUMNS, ks, restarts)]
    return spark.createDataFrame(rows, "k int, inertia double, score double")


def fit_segments(scaled: DataFrame, restarts: int = 10) -> list[list[float]]:
    train = scaled.filter(F.col("split") == "train")
    _, centres = G.fit_kmeans(train, COUNT_COLUMNS, SEGMENTS, restarts=restarts)
    return centres


def kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    scaled, _ = scaled_rows(tables(spark, root))
    centres = fit_segments(scaled)
    return G.assign_segments(scaled, COUNT_COLUMNS, centres).select(*KEY, "split", "segment")


def segment_map(spark: SparkSession, root: str) -> DataFrame:
    scaled, _ = scaled_rows(tables(spark, root))
    train = scaled.filter(F.col("split") == "train")
    pcs = G.pca_apply(train, G.fit_pca(train, COUNT_COLUMNS, 3))
    segs = G.assign_segments(train, COUNT_COLUMNS, fit_segments(scaled))
    return G.segment_map(pcs, segs).withColumn("segment", F.col("segment").cast("int"))


def gbt_classifier(spark: SparkSession, root: str) -> DataFrame:
    scaled, _ = scaled_rows(tables(spark, root))
    data = M.assemble(scaled, COUNT_COLUMNS)
    model = M.gbt("y", seed=0).fit(data.filter(F.col("split") == "train"))
    pred = M.with_probability(model.transform(data.filter(F.col("split") == "test")))
    return pred.select(*KEY, "y", "prediction", F.col("p1").alias("probability"))


def grid_search_cv(spark: SparkSession, root: str, grid=None, folds: int = 5) -> DataFrame:
    grid = FOREST_GRID if grid is None else grid
    scaled, _ = scaled_rows(tables(spark, root))
    train = M.bounded_rows(scaled.filter(F.col("split") == "train"), MOST_FITTED)
    train = M.assemble(E.balanced_class_weights(train), COUNT_COLUMNS)
    rf = M.forest(grid[0])
    _, best, scores = M.grid_search(rf, rf.numTrees, grid, materialize(train), folds)
    rows = [(int(n), float(f), int(n) == int(best)) for n, f in scores]
    return spark.createDataFrame(rows, "num_trees int, mean_f1 double, best boolean")


# ----------------------------------------------------------------------------------------
# Training jobs and the bundle

def fit_encoding(train: DataFrame) -> ChurnBundle:
    """A bundle without its model: fills, vocabulary, scaling and segments as found in ``train``."""
    ranges = E.fit_ranges(train, COUNT_COLUMNS)
    _, centres = G.fit_kmeans(E.minmax_apply(train.select(*COUNT_COLUMNS), ranges), COUNT_COLUMNS, SEGMENTS)
    return ChurnBundle(fill_category="missing", category_columns=list(K.CATEGORY_COLUMNS),
                       vocabulary=VOCABULARY, ranges={k: list(v) for k, v in ranges.items()},
                       segment_columns=COUNT_COLUMNS, centres=centres, segments=SEGMENTS,
                       feature_list=MODEL_COLUMNS + [f"kmeans_{i}" for i in range(SEGMENTS)])


def build_bundle_inputs(t, kept: DataFrame | None = None):
    """Split training rows, the fitted encoding state and the model frame."""
    rows = materialize(materialize(split_rows(t, kept)).orderBy(*KEY))  # sorting reads its input twice
    bundle = fit_encoding(rows.filter(F.col("split") == "train"))
    bundle.check()
    frame = materialize(bundle.features(rows, keep=[*KEY, "y", "split"]))  # fitted and scored
    return rows, bundle, M.assemble(frame, bundle.feature_list)


def _report_all(pred: DataFrame) -> DataFrame:
    parts = [X.classification_report(pred.filter(F.col("split") == s)).withColumn("rows", F.lit(s))
             for s in ("train", "test")]
    parts.append(X.classification_report(pred).withColumn("rows", F.lit("both")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def train_forest_bundle(t, out_dir: str, kept: DataFrame | None = None, grid=None, folds: int = 5,
                        most_fitted: int = MOST_FITTED):
    """Fit the class-weighted forest bundle, choosing the tree count by CV; save the
    bundle and the classification report under ``out_dir``.  The forest is fitted on about
    ``most_fitted`` of the training rows at most; all rows are scored and reported."""
    grid = FOREST_GRID if grid is None else grid
    rows, bundle, data = build_bundle_inputs(t, kept)
    train = M.bounded_rows(data.filter(F.col("split") == "train"), most_fitted)
    train = materialize(E.balanced_class_weights(train))
    rf = M.forest(grid[0])
    model, _, _ = M.grid_search(rf, rf.numTrees, grid, train, folds)
    bundle.model = model
    bundle.save(f"{out_dir}/bundle")
    pred = M.with_probability(model.transform(data))
    pred = materialize(pred.select(*KEY, "y", "split", "prediction", "p1"))  # reported by split and returned
    _report_all(pred).write.mode("overwrite").parquet(f"{out_dir}/classification_report")
    return bundle, pred


def churn_forest_training(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "churn_forest")
    _, pred = train_forest_bundle(tables(spark, root), out_dir)
    return pred.filter(F.col("split") == "test").select(*KEY, "y", "prediction",
                                                        F.col("p1").alias("probability"))


def churn_logistic_training(spark: SparkSession, root: str, out_dir: str | None = None,
                            folds: int = 10) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "churn_logistic")
    rows, bundle, data = build_bundle_inputs(tables(spark, root))
    train = materialize(data.filter(F.col("split") == "train"))
    lr = M.logistic(train.count(), c=2.0, tol=0.0005)
    model, _, _ = M.grid_search(lr, lr.regParam, [lr.getRegParam()], train, folds)
    bundle.model = model
    bundle.save(f"{out_dir}/bundle")
    pred = M.with_probability(model.transform(data))
    _report_all(pred).write.mode("overwrite").parquet(f"{out_dir}/classification_report")
    return pred.filter(F.col("split") == "test").select(*KEY, "y", "prediction", F.col("p1").alias("probability"))


def model_bundle_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the forest bundle, load it in a fresh session and score the test
    rows with both."""
    out_dir = out_dir or work_dir(spark, "bundle_roundtrip")
    t = tables(spark, root)
    bundle, _ = train_forest_bundle(t, out_dir)
    test = split_rows(t).filter(F.col("split") == "test")
    test.write.mode("overwrite").parquet(f"{out_dir}/test_rows")
    before = score(bundle.pipeline(), spark.read.schema(test.schema).parquet(f"{out_dir}/test_rows"))
    fresh = spark.newSession()
    after = score(PipelineModel.load(f"{out_dir}/bundle"), fresh.read.schema(test.schema).parquet(f"{out_dir}/test_rows"))
    b = before.select(*KEY, F.col("prediction").alias("prediction_before"),
                      F.col("probability").alias("probability_before"))
    a = after.select(*KEY, F.col("prediction").alias("prediction_after"),
                     F.col("probability").alias("probability_after"))
    return b.join(a, KEY, "inner").select(*KEY, "prediction_before", "prediction_after", "probability_before",
                                          "probability_after")


def settled_before(kept: DataFrame, day, n: int = 3) -> DataFrame:
    """Cohort rows whose day-``n`` label is known before ``day``: nothing that happens from then on
    can change them."""
    return kept.filter(F.date_add("cohort_date", n) < F.lit(day))


def score_cohorts(t, cohorts: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """Every one of ``cohorts`` with its probability of retention; fits nothing and trims nothing."""
    return score(pipeline, feature_rows(t, cohorts)).select(
        *KEY, "probability", (F.col("probability") <= 0.5).cast("int").alias("churn_predicted"))


def new_cohort_scoring(spark: SparkSession, root: str, days: int = 7, bundle_dir: str | None = None,
                       out_path: str | None = None) -> DataFrame:
    """Score the kept cohort rows of the last ``days`` cohort days (distinct days with new users) with
    the bundle saved in ``bundle_dir``.  Without one, the training job runs first, on cohorts whose
    labels were known before the first scored day.  The predicted-churn list is written beside."""
    t = tables(spark, root)
    kept = kept_rows(t)
    cohort_days = [r[0] for r in kept.select("cohort_date").distinct().orderBy(F.desc("cohort_date"))
                   .limit(days).collect()]
    if not cohort_days:
        return spark.createDataFrame([], "user_id string, cohort_date date, probability double, churn_predicted int")
    first_scored = min(cohort_days)
    if bundle_dir is None:
        bundle_dir = work_dir(spark, "scoring_bundle")
        train_forest_bundle(t, bundle_dir, kept=settled_before(kept, first_scored))
    scored = kept.filter(F.col("cohort_date") >= F.lit(first_scored))
    out = materialize(score_cohorts(t, scored, PipelineModel.load(f"{bundle_dir}/bundle")))  # listed and returned
    out_path = out_path or work_dir(spark, "predicted_churn")
    out.filter("churn_predicted = 1").select(*KEY).write.mode("overwrite").parquet(out_path)
    return out


def calibration(scored: DataFrame, known: DataFrame) -> DataFrame:
    """Per cohort day with labels in ``known``, and tenth of the probability: scored users, their mean
    probability, and how many stayed.  Tenths without users are listed too."""
    rows = scored.join(known.select(*KEY, "y"), KEY).withColumn("band", F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int"))
    found = rows.groupBy("cohort_date", "band").agg(F.count("*").alias("new_users"), F.avg("probability").alias("mean_probability"),
                                                    F.count_if(F.col("y") == 1).alias("retained"))
    found = materialize(found)
    bands = found.select("cohort_date").distinct().withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(9))))
    out = bands.join(found, ["cohort_date", "band"], "left").fillna(0, subset=["new_users", "retained"])
    return out.withColumn("observed_rate", F.try_divide(F.col("retained").cast("double"), F.col("new_users")))


def scoring_calibration(spark: SparkSession, root: str, days: int = 7, bundle_dir: str | None = None) -> DataFrame:
    """The scores of ``new_cohort_scoring`` against day-3 retention, for the days on which it is known."""
    scored = new_cohort_scoring(spark, root, days, bundle_dir)
    return calibration(scored, labels(tables(spark, root), 3).filter("observed"))


def retraining_backtest(spark: SparkSession, root: str, warm_up: int = 14, num_trees: int = 110) -> DataFrame:
    """Replay past weeks: score each week's new users with a model trained on all labels known by its
    Monday, and with the first such model, to see what retraining is worth.  Weeks count from
    ``warm_up`` days after the first cohort day.  One forest is fitted a week."""
    rows = materialize(training_rows(tables(spark, root)).withColumn("week_start", F.trunc("cohort_date", "week")).orderBy(*KEY))
    first_day = rows.agg(F.min("cohort_date")).first()[0]
    weeks = [r[0] for r in rows.select("week_start").distinct().filter(F.col("week_start") >= F.date_add(F.lit(first_day).cast("date"), warm_up))
             .orderBy("week_start").collect()]
    first, out = None, spark.createDataFrame([], "week_start date, model string, fitted_rows long, scored_rows long, retained long, "
                                                 "weighted_f1 double, accuracy double, baseline_f1 double")
    for week in weeks:
        train = M.bounded_rows(settled_before(rows, week), MOST_FITTED)
        bundle = fit_encoding(train)
        data = M.assemble(bundle.features(train, keep=[*KEY, "y"]), bundle.feature_list)
        bundle.model = M.forest(num_trees).fit(E.balanced_class_weights(data))
        sizes = {r["y"]: r["count"] for r in train.groupBy("y").count().collect()}
        fitted = bundle, sum(sizes.values()), max(sizes, key=lambda y: (sizes[y], y))
        first = first or fitted
        scored = rows.filter(F.col("week_start") == F.lit(week))
        totals = scored.agg(F.count("*").alias("scored_rows"), F.count_if(F.col("y") == 1).alias("retained")).first()
        for name, (model, n, commoner) in (("retrained", fitted), ("first", first)):
            scores = X.model_scores(score(model.pipeline(), scored, keep=[*KEY, "y"])).first()
            baseline = X.model_scores(scored.withColumn("prediction", F.lit(commoner))).first()
            line = [(week, name, n, totals.scored_rows, totals.retained, scores.weighted_f1, scores.accuracy, baseline.weighted_f1)]
            out = out.unionByName(spark.createDataFrame(line, out.schema))
    return out


# ----------------------------------------------------------------------------------------
# Labels on feature rows and the full training cleaning

def attach_label(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows (before filling) with their day-3 label; one row per feature row."""
    from cohortflow.operators.cohorts import attach_label as _attach
    t = tables(spark, root)
    out = _attach(feature_rows(t), labels(t, 3))
    return out.select(*KEY, "y", "observed", "SignIn", *DEMAND)


def training_set_build(spark: SparkSession, root: str, out_path: str | None = None, seed: int = SPLIT_SEED) -> DataFrame:
    """The full training cleaning, in order: sequential percentile trim of the counts,
    constant path columns dropped and path nulls zeroed, mode fill of the channel count,
    OS inferred, test traffic removed, channels grouped, cities tiered, observed labels
    attached, train/test split, unknown gender filled from the nearest train rows and
    other statuses filled by one seeded draw.  Written partitioned by cohort day."""
    from cohortflow.operators import impute as I
    from cohortflow.operators import paths as P
    from cohortflow.plans.cleaning_queries import TRIM_STEPS
    from cohortflow.plans.feature_queries import full_feature_rows
    t = tables(spark, root)
    rows = materialize(full_feature_rows(t))
    trimmed, _ = K.percentile_trim(rows, TRIM_STEPS)
    paths = [p for p in P.PATHS if p in trimmed.columns]
    trimmed = trimmed.fillna(0, subset=paths)
    trimmed = materialize(K.drop_constant_columns(trimmed, paths))
    out = K.mode_impute(trimmed, "default_buyer")
    out = K.city_tier(K.channel_groups(K.exclude_test_traffic(K.infer_os(out))))
    lab = labels(t, 3).filter("observed").select(*KEY, "y")
    out = E.train_test_split(out.join(lab, KEY, "inner"), seed=seed)
    out = materialize(out)
    out = I.knn_impute(out, COUNT_COLUMNS, "gender", k=5, donor_filter=F.col("split") == "train")
    out = K.fill_defaults(K.random_category_fill(out, seed))
    out_path = out_path or work_dir(spark, "training_set")
    sinks.write_partitions(out, out_path, "cohort_date")
    return sinks.read_written(out, out_path, "cohort_date")


def feature_drift_report(spark: SparkSession, root: str, days: int = 7, floor_share: float = 1e-4) -> DataFrame:
    """Drift of the first-day counts between the last ``days`` cohort days (recent) and
    all earlier kept cohort days (base): per feature the row counts, both means and the
    population stability index over the bins 0, 1, 2 and 3 or more, with a bin share
    of 0 counted as ``floor_share``.  A high index says the bundle sees new behaviour."""
    t = tables(spark, root)
    kept = kept_rows(t)
    recent_days = [r[0] for r in kept.select("cohort_date").distinct().orderBy(F.desc("cohort_date"))
                   .limit(days).collect()]
    rows = K.fill_defaults(feature_rows(t, kept)).withColumn(
        "window", F.when(F.col("cohort_date").isin(recent_days), "recent").otherwise("base"))
    long = rows.select("window", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                              F.col(c).cast("long").alias("v"))
                                                     for c in COUNT_COLUMNS])).alias("s")).select("window", "s.*")
    per_bin = (long.groupBy("feature", F.least(F.col("v"), F.lit(3)).alias("bin"))
               .agg(F.count_if(F.col("window") == "base").alias("nb"),
                    F.count_if(F.col("window") == "recent").alias("nr")))
    totals = long.groupBy("feature").agg(
        F.count_if(F.col("window") == "base").alias("n_base"), F.count_if(F.col("window") == "recent").alias("n_recent"),
        F.avg(F.when(F.col("window") == "base", F.col("v"))).alias("mean_base"),
        F.avg(F.when(F.col("window") == "recent", F.col("v"))).alias("mean_recent"))
    bins = totals.select("feature", F.explode(F.array(*[F.lit(b) for b in range(4)])).alias("bin"))
    filled = bins.join(per_bin, ["feature", "bin"], "left").fillna(0, subset=["nb", "nr"]).join(totals, "feature")
    pb = F.greatest(F.coalesce(F.try_divide(F.col("nb").cast("double"), F.col("n_base")), F.lit(0.0)),
                    F.lit(floor_share))
    pr = F.greatest(F.coalesce(F.try_divide(F.col("nr").cast("double"), F.col("n_recent")), F.lit(0.0)),
                    F.lit(floor_share))
    term = (pr - pb) * F.log(pr / pb)
    out = filled.groupBy("feature", "n_base", "n_recent", "mean_base", "mean_recent").agg(F.sum(term).alias("psi"))
    return out.select("feature", "n_base", "n_recent", "mean_base", "mean_recent", "psi")


# ----------------------------------------------------------------------------------------
# Retention breakdowns over training rows

def invite_retention(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    ext = FT.external_features(kept_rows(t), t.app_users, t.coin_group_links, t.invite_logs)
    rows = training_rows(t).select(*KEY, "y").join(ext.select(*KEY, "lucky_money", "coin"), KEY, "inner")
    out = (rows.groupBy("lucky_money", "coin")
           .agg(F.count(F.lit(1)).alias("new_users"), F.count_if(F.col("y") == 1).alias("retained")))
    return out.withColumn("rate", F.col("retained") / F.col("new_users"))


def retention_by_channel(spark: SparkSession, root: str) -> DataFrame:
    from cohortflow.plans.cleaning_queries import device_with_channel
    t = tables(spark, root)
    groups = K.channel_groups(K.infer_os(K.exclude_test_traffic(device_with_channel(t))))
    rows = training_rows(t).select(*KEY, "y").join(groups.select(*KEY, "fromchannel"), KEY, "inner")
    out = (rows.groupBy(F.col("fromchannel").alias("channel_group"))
           .agg(F.count(F.lit(1)).alias("new_users"), F.count_if(F.col("y") == 1).alias("retained")))
    return out.withColumn("rate", F.col("retained") / F.col("new_users"))


def retention_by_city_tier(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    tiers = K.city_tier(FT.device_location(cohort_rows(t), t.app_events)).select(*KEY, "city")
    rows = training_rows(t).select(*KEY, "y").join(tiers, KEY, "inner")
    out = (rows.groupBy(F.col("city").alias("city_tier"))
           .agg(F.count(F.lit(1)).alias("new_users"), F.count_if(F.col("y") == 1).alias("retained")))
    return out.withColumn("rate", F.col("retained") / F.col("new_users"))


def path_retention_lift(spark: SparkSession, root: str) -> DataFrame:
    from cohortflow.operators import paths as P
    t = tables(spark, root)
    cohorts = cohort_rows(t)
    counts = P.path_counts(cohorts, P.action_tokens(t.app_events, cohorts))
    rows = training_rows(t).select(*KEY, "y").join(counts, KEY, "left").fillna(0, subset=list(P.PATHS))
    aggs = []
    for p in P.PATHS:
        on = F.col(p) >= 1
        aggs += [F.count_if(on).alias(f"{p}__n"), F.count_if(on & (F.col("y") == 1)).alias(f"{p}__r"),
                 F.count_if(~on).alias(f"{p}__m"), F.count_if(~on & (F.col("y") == 1)).alias(f"{p}__s")]
    wide = rows.agg(*aggs)
    structs = []
    for p in P.PATHS:
        rw = F.try_divide(F.col(f"{p}__r").cast("double"), F.col(f"{p}__n"))
        ro = F.try_divide(F.col(f"{p}__s").cast("double"), F.col(f"{p}__m"))
        structs.append(F.struct(F.lit(p).alias("path"), F.col(f"{p}__n").alias("with_path"), rw.alias("rate_with"),
                                ro.alias("rate_without"), F.when(ro != 0, F.try_divide(rw, ro)).alias("lift")))
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def daily_conversion_churn_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort day: kept new users, the percent with a paid first order that day and
    the percent not active on day three (null while day three is unobserved)."""
    t = tables(spark, root)
    kept = kept_rows(t)
    paid = FT.first_order_flag(kept, t.shop_orders)
    rows = kept.join(labels(t, 3), KEY, "inner").join(paid, KEY, "inner")
    out = rows.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("new_users"),
        (F.lit(100.0) * F.count_if(F.col("payorder") == 1) / F.count(F.lit(1))).alias("transform_rate"),
        F.bool_and("observed").alias("_obs"),
        (F.lit(100.0) * F.count_if(F.col("y") == 0) / F.count(F.lit(1))).alias("_churn"))
    return out.select("cohort_date", "new_users", "transform_rate",
                      F.when(F.col("_obs"), F.col("_churn")).alias("churn_rate"))

