"""Classification jobs: feature rows with a stable row key, splits, folds and scoring.

The row key comes from each record's content and the number of the copy, so repeated reports stay
separate rows and every seeded split is the same however the table is stored or partitioned.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.names import tidy_name
from crashlens.operators import features, metrics, models, quality, rare_classes, splits
from crashlens.plans.exploration import PREPARE_CLASSIFICATION_SQL
from crashlens.session import new_table_path, shared_dir
from crashlens.sources.tables import read_reports, read_table, with_row_key
from crashlens.spec import DEFAULT_SPEC

ROW_KEY = "row_key"
# What the jobs read of a report; rows that agree in these are interchangeable.
KEYED_COLUMNS = ("INCIDENTDETAILS_ID", "DATETIME_PST", "SEVERITY", "X", "Y", "COLLISION_TYPE")


def keyed_classification_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification rows of the clean reports, each with its source row key."""
    raw = with_row_key(read_reports(spark, base_dir), KEYED_COLUMNS, ROW_KEY)
    clean = quality.clean_reports(raw, extra=[ROW_KEY])
    return features.classification_rows(clean, keep=["incidentdetails_id", ROW_KEY])


def split_rows(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Classification rows with their holdout ``split``.

    The rows are persisted first: the exact-size cut counts them and ranks them in two passes.
    """
    rows = keyed_classification_rows(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return splits.holdout_split(rows, ROW_KEY, seed)


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, validation and test assignment of every classification row (seed 42)."""
    return split_rows(spark, base_dir).select("incidentdetails_id", "label", "split")


def fold_rows(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """The training pool (train and validation splits) with a stratified ``fold``."""
    pool = split_rows(spark, base_dir, seed).filter(F.col("split") != "test")
    return splits.stratified_folds(pool, k, "label", ROW_KEY, seed)


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five class-stratified folds over the training pool."""
    return fold_rows(spark, base_dir).select("incidentdetails_id", "label", "fold")


def _stored_model(spark: SparkSession, base_dir: str, name: str) -> models.DenseModel:
    return models.load_model(read_table(spark, base_dir, "model_parameters"), name)


def softmax_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class probabilities of every classification row under the stored logistic regression."""
    rows = features.classification_rows(quality.clean_reports(read_reports(spark, base_dir)))
    return models.score(rows, _stored_model(spark, base_dir, "softmax_tuned"))


def mlp_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class probabilities of every classification row under the stored one-hidden-layer network."""
    rows = features.classification_rows(quality.clean_reports(read_reports(spark, base_dir)))
    return models.score(rows, _stored_model(spark, base_dir, "mlp_tuned"))


def scored_test_output(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Score the rows with both stored models, write them in the scored-row layout and return them."""
    rows = features.classification_rows(quality.clean_reports(read_reports(spark, base_dir)))
    parts = []
    for name in ("softmax_tuned", "mlp_tuned"):
        scored = models.score(rows, _stored_model(spark, base_dir, name))
        parts.append(scored.select("incidentdetails_id", F.lit(name).alias("model"), "label", "prediction",
                                   "probability"))
    path = new_table_path(output_root or shared_dir(spark), "scored_rows")
    parts[0].unionByName(parts[1]).write.parquet(path)
    return spark.read.parquet(path)


def fill_unstated_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What both stored classifiers take the collision type of each valid report to be that states none."""
    unstated = quality.clean_reports(read_reports(spark, base_dir), types=[DEFAULT_SPEC.sentinel])
    rows, named = features.classification_rows(unstated, keep=["incidentdetails_id"]), ["incidentdetails_id"]
    names = F.array(*[F.lit(c) for c in DEFAULT_SPEC.classes])
    for kind in ("softmax", "mlp"):
        scored = models.score(rows, _stored_model(spark, base_dir, f"{kind}_tuned"), keep=[*named, *models.MODEL_INPUTS])
        rows = scored.withColumns({f"{kind}_type": F.element_at(names, F.col("prediction") + 1),
                                   f"{kind}_probability": F.array_max("probability")})
        named += [f"{kind}_type", f"{kind}_probability"]
    return rows.select(*named, (F.col("softmax_type") == F.col("mlp_type")).alias("agree"))


def _scoring_sql(model: str, hidden: bool) -> str:
    """Reference SQL: the forward pass as joins of unpivoted features with the parameter table."""
    inputs = ["(x - (SELECT value FROM p WHERE layer = 'x_mean' AND col = 0)) / "
              "(SELECT value FROM p WHERE layer = 'x_scale' AND col = 0)",
              "(y - (SELECT value FROM p WHERE layer = 'x_mean' AND col = 1)) / "
              "(SELECT value FROM p WHERE layer = 'x_scale' AND col = 1)",
              "hour_sin", "hour_cos", "severity_fatal", "severity_injury", "severity_property"]
    feats = " UNION ALL ".join(f"SELECT rid, {i} AS i, {e} AS f FROM r" for i, e in enumerate(inputs))
    first_w, first_b = ("W1", "b1") if hidden else ("W", "b")
    layer1 = f"""l1 AS (SELECT f.rid, w.col AS j, sum(f.f * w.value) + any_value(b.value) AS z
      FROM feats f JOIN p w ON w.layer = '{first_w}' AND w.row = f.i JOIN p b ON b.layer = '{first_b}' AND b.col = w.col
      GROUP BY f.rid, w.col)"""
    if hidden:
        logits = f"""{layer1},
h AS (SELECT rid, j AS i, greatest(z, 0.0) AS f FROM l1),
lg AS (SELECT h.rid, w.col AS j, sum(h.f * w.value) + any_value(b.value) AS z
      FROM h JOIN p w ON w.layer = 'W2' AND w.row = h.i JOIN p b ON b.layer = 'b2' AND b.col = w.col GROUP BY h.rid, w.col)"""
    else:
        logits = layer1.replace("l1 AS", "lg AS")
    return f"""WITH cls AS ({PREPARE_CLASSIFICATION_SQL}),
r AS (SELECT row_number() OVER () AS rid, * FROM cls),
p AS (SELECT * FROM model_parameters WHERE model = '{model}'),
feats AS ({feats}),
{logits},
e AS (SELECT rid, j, exp(z - max(z) OVER (PARTITION BY rid)) AS e FROM lg),
pr AS (SELECT rid, list(e / s ORDER BY j) AS probability FROM (
        SELECT *, sum(e) OVER (PARTITION BY rid) AS s FROM e) GROUP BY rid)
SELECT r.incidentdetails_id, r.label, pr.probability,
       CAST(list_position(pr.probability, list_max(pr.probability)) - 1 AS INTEGER) AS prediction
FROM r JOIN pr USING (rid)"""


SOFTMAX_PREDICT_SQL = _scoring_sql("softmax_tuned", hidden=False)
MLP_PREDICT_SQL = _scoring_sql("mlp_tuned", hidden=True)
SCORED_TEST_OUTPUT_SQL = (
    f"SELECT incidentdetails_id, 'softmax_tuned' AS model, label, prediction, probability FROM ({SOFTMAX_PREDICT_SQL}) "
    f"UNION ALL SELECT incidentdetails_id, 'mlp_tuned', label, prediction, probability FROM ({MLP_PREDICT_SQL})")


def model_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both stored models read into fitted-model values and written back as a parameter table.

    The round trip is exact, so the table is also the form the trainers return their models in.
    """
    stored = read_table(spark, base_dir, "model_parameters")
    fitted = {name: models.load_model(stored, name) for name in ("softmax_tuned", "mlp_tuned")}
    return models.model_table(spark, fitted)


MODEL_PARAMETERS_SQL = """SELECT DISTINCT model, layer, CAST("row" AS INTEGER) AS "row", CAST(col AS INTEGER) AS col, value
FROM model_parameters WHERE model IN ('softmax_tuned', 'mlp_tuned')"""


def classifier_improvements(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Whether class weights, prior correction or more features let the classifier recognise rare collision types.

    Every variant is fitted on the training split and measured on the test split; its scored rows go to the table
    ``improvement_scores``.
    """
    root = output_root or shared_dir(spark)
    raw = with_row_key(read_reports(spark, base_dir), [*KEYED_COLUMNS, "LOCATION_TEXT"], ROW_KEY)
    clean = quality.clean_reports(raw, extra=[ROW_KEY, "LOCATION_TEXT"]).withColumns({
        "weekday": F.weekday("datetime_pst").cast("string"), "location": tidy_name(F.col("LOCATION_TEXT"))})
    flags = ["weekday", "time_bin", "location"]
    keyed_path, split_path = new_table_path(root, "improvement_rows"), new_table_path(root, "improvement_splits")
    features.classification_rows(clean, keep=[ROW_KEY, *flags]).write.parquet(keyed_path)
    splits.holdout_split(spark.read.parquet(keyed_path), ROW_KEY).write.parquet(split_path)
    rows = spark.read.parquet(split_path)
    objectives, scored = rare_classes.scored_variants(
        rows.filter("split = 'train'"), rows.filter("split = 'test'").drop(ROW_KEY), flags)
    scores_path = new_table_path(root, "improvement_scores")
    scored.write.parquet(scores_path)
    reached = spark.createDataFrame(list(objectives.items()), "variant string, objective double")
    return reached.join(metrics.metric_summary(spark.read.parquet(scores_path), model="variant"), "variant").select(
        "variant", "objective", "accuracy", "balanced_accuracy", "macro_precision", "macro_recall", "macro_f1", "macro_ap")
