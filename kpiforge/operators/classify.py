"""Classification of cases: encoding, a seeded hold-out split, four MLlib models and their scores.

Training is distributed by MLlib; levels and class labels are tables that rows are
joined with, so their number has no limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.numbers import without_nan
from kpiforge.operators.filters import col, require_columns
from kpiforge.operators.ordering import global_rank

ROWS_PER_PARTITION = 100_000
SPLIT_SEED = 42
TEST_SHARE = 0.3
SPLIT_BUCKETS = 10000


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of the text columns: ``column`` (its position), ``value`` and ``slot`` from 0.

    Slots follow the order of the columns, then code points, with a null level last.
    """
    require_columns(df, list(columns))
    pairs = F.array(*[F.struct(F.lit(i).alias("column"), col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    values = df.select(F.inline(pairs)).distinct()
    ranked = global_rank(values, [F.col("column"), F.col("value").asc_nulls_last()], name="_r")
    return ranked.select("column", "value", (F.col("_r") - 1).cast("int").alias("slot"))


def _with_slots(df: DataFrame, text: Sequence[str], levels: DataFrame) -> DataFrame:
    """``df`` with the slot of each text column's level: ``_slot0``, ``_slot1`` and so on."""
    rows = df
    for i, c in enumerate(text):
        own = levels.where(F.col("column") == i).select(F.col("value").alias(f"_value{i}"), F.col("slot").alias(f"_slot{i}"))
        rows = rows.join(own, col(c).cast("string").eqNullSafe(F.col(f"_value{i}"))).drop(f"_value{i}")
    return rows


def with_features(df: DataFrame, text: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """``df`` with ``features``: one slot per level of every text column, then the numbers unscaled."""
    levels = category_levels(df, text)
    width = levels.count()
    parts, end = [], F.lit(0)
    for i in range(len(text)):
        name = f"_slot{i}"
        parts += [F.array_repeat(F.lit(0.0), F.col(name) - end), F.array(F.lit(1.0))]
        end = F.col(name) + 1
    parts += [F.array_repeat(F.lit(0.0), F.lit(width) - end), F.array(*[col(c).cast("double") for c in numeric])]
    return _with_slots(df, text, levels).select(*[col(c) for c in df.columns], F.concat(*parts).alias("features"))


def with_sparse_features(df: DataFrame, text: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """The same ``features`` as a sparse vector, whose size doesn't grow with the number of levels.

    A missing number counts as the column's mean; a further feature tells where it was missing.
    """
    levels = category_levels(df, text)
    first = {r.column: r.slot for r in levels.groupBy("column").agg(F.min("slot").alias("slot")).collect()}  # a row per column
    numbers = {f"_number{i}": without_nan(col(c)) for i, c in enumerate(numeric)}
    means = df.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(name) for name, c in numbers.items()]).first()
    with_gaps = [i for i, c in enumerate(numeric) if df.where(without_nan(col(c)).isNull()).limit(1).count()]
    slots = [f"_slot{i}" for i in range(len(text))]
    rows = _with_slots(df, text, levels).withColumns(
        {f"_slot{i}": (F.col(f"_slot{i}") - first.get(i, 0)).cast("double") for i in range(len(text))}
        | {name: F.coalesce(c, F.lit(means[name])) for name, c in numbers.items()}
        | {f"_gap{i}": numbers[f"_number{i}"].isNull().cast("double") for i in with_gaps}
    )
    encoder = OneHotEncoder(inputCols=slots, outputCols=[f"_hot{i}" for i in range(len(text))], dropLast=False)
    parts = [*encoder.getOutputCols(), *numbers, *[f"_gap{i}" for i in with_gaps]]
    encoded = VectorAssembler(inputCols=parts, outputCol="features").transform(encoder.fit(rows).transform(rows))
    return encoded.select(*[col(c) for c in df.columns], "features")


def encode_features(df: DataFrame, key: str, text: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """(key, features array<double>) with levels fixed over all rows before any split."""
    return with_features(df, text, numeric).select(col(key).alias(key), "features")


def encode_labels(df: DataFrame, label: str) -> DataFrame:
    """Distinct non-null labels in code point order, numbered 0..k-1, with their row counts."""
    counts = df.where(col(label).isNotNull()).groupBy(col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(counts, [F.col("label").asc_nulls_last()], name="_r")
    return ranked.select("label", (F.col("_r") - 1).cast("int").alias("label_idx"), "n")


def decode_labels(predictions: DataFrame, labels: DataFrame, index: str, name: str) -> DataFrame:
    """Map label positions back to label text."""
    lookup = labels.select(F.col("label_idx").cast("double").alias(index), F.col("label").alias(name))
    return predictions.join(lookup, index, "left")


def split_flag(key: Column | str, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> Column:
    """Whether a row is held out: a hash of its key and the seed, independent of partitioning."""
    k = col(key) if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(SPLIT_BUCKETS))
    return bucket < F.lit(int(round(test_share * SPLIT_BUCKETS)))


def make_model(kind: str, n_train: int, seed: int = SPLIT_SEED):
    """The estimator of each model family, set up as close to the usual defaults as MLlib allows."""
    reg = 1.0 / max(n_train, 1)
    if kind == "tree":
        return DecisionTreeClassifier(
            impurity="gini", maxDepth=30, maxBins=64, minInstancesPerNode=1, seed=seed, cacheNodeIds=True
        )
    if kind == "forest":
        return RandomForestClassifier(
            numTrees=100, featureSubsetStrategy="sqrt", impurity="gini", maxDepth=30, maxBins=64,
            bootstrap=True, seed=seed, maxMemoryInMB=1024, cacheNodeIds=True,
        )
    if kind == "logistic":
        return LogisticRegression(
            family="multinomial", regParam=reg, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-6
        )
    if kind == "svm":
        # One binary machine per class, trained side by side; each pass over the data is one Spark job.
        svc = LinearSVC(regParam=reg, standardization=True, maxIter=1000, tol=1e-6)
        return OneVsRest(classifier=svc, parallelism=4)
    raise ValueError(f"unknown model {kind!r}")


def training_partitions(spark, n_rows: int, kind: str) -> int:
    """Partitions for a fit.

    Each optimiser iteration (logistic, SVM) is a Spark job with little work per
    row, so those fits get one partition per ROWS_PER_PARTITION rows.  Growing many
    trees is compute-bound, so forests use every core at least.
    """
    least = spark.sparkContext.defaultParallelism if kind == "forest" else 1
    return max(least, -(-n_rows // ROWS_PER_PARTITION))


def fit_and_predict(data: DataFrame, kind: str) -> DataFrame:
    """Train on rows with ``is_test`` false and predict the held-out rows.

    ``data`` holds (features vector, label_idx int, is_test boolean).
    Returns (label_idx, prediction) for the test rows.
    """
    prepared = data.select("features", F.col("label_idx").cast("double").alias("label"), "is_test").persist(StorageLevel.MEMORY_AND_DISK)
    train = prepared.where(~F.col("is_test")).drop("is_test")
    n_train = train.count()
    train = train.repartition(training_partitions(data.sparkSession, n_train, kind)).persist(StorageLevel.MEMORY_AND_DISK)
    test = prepared.where(F.col("is_test"))
    model = make_model(kind, n_train).setFeaturesCol("features").setLabelCol("label")
    fitted = model.fit(train)
    train.unpersist()
    return fitted.transform(test).select(F.col("label").alias("actual_idx"), F.col("prediction").alias("predicted_idx"))


FOLDS = 2


def score_unseen(df: DataFrame, key: str, label: str, text: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """A label and its probability for every row, from a model that wasn't trained on it.

    Rows without a label are predicted by a model of all labelled ones.  Labelled rows
    are dealt into folds by the rank of their hashed key, and each fold is predicted by
    a model of the others, so neither row order nor partitioning has a say.  Rows of one
    key stay together.  Returns ``key``, is_open, predicted and confidence.
    """
    keys = df.where(col(label).isNotNull()).select(col(key).alias("_key")).distinct()
    ranked = global_rank(keys, [F.xxhash64("_key"), F.col("_key")], name="_rank")
    if ranked.count() < FOLDS:
        raise ValueError(f"at least {FOLDS} rows with a known {label} are needed")
    labels = encode_labels(df, label).select(F.col("label").alias("_label"), (F.col("label_idx") + 1).alias("_index"))
    folds = ranked.select("_key", (F.col("_rank") % FOLDS).cast("int").alias("_fold"))
    rows = with_sparse_features(df, text, numeric)
    rows = rows.join(labels, col(label) == F.col("_label"), "left").join(folds, col(key) == F.col("_key"), "left").select(
        col(key).alias(key), "features", F.col("_index").cast("double").alias("_index"), F.when(F.col("_index").isNotNull(), F.col("_fold")).alias("_fold")
    )
    # Fits read their rows many times.
    n_rows = rows.count()
    rows = rows.repartition(training_partitions(df.sparkSession, n_rows, "logistic")).persist(StorageLevel.MEMORY_AND_DISK)
    known, scored = rows.where("_index IS NOT NULL"), []
    for fold in (None, *range(FOLDS)):
        train, unseen = (known, rows.where("_index IS NULL")) if fold is None else (known.where(F.col("_fold") != fold), known.where(F.col("_fold") == fold))
        if unseen.isEmpty():
            continue
        # Labels count from 1, since a fit needs two classes; class 0 has no rows and no probability.
        model = LogisticRegression(family="multinomial", regParam=1.0 / train.count(), maxIter=200, featuresCol="features", labelCol="_index")
        found = model.fit(train).transform(unseen)
        scored.append(found.select(
            key, F.lit(fold is None).alias("is_open"), F.col("prediction").cast("int").alias("_index"), F.array_max(vector_to_array("probability")).alias("confidence")
        ))
    return reduce(DataFrame.unionByName, scored).join(labels, "_index").select(key, "is_open", F.col("_label").alias("predicted"), "confidence")



def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Counts per (actual, predicted) pair of labels."""
    return pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def class_report(pairs: DataFrame) -> DataFrame:
    """Per class of either side: precision, recall and F1 in percent, and the actual count."""
    confusion = confusion_matrix(pairs)
    by_actual = confusion.groupBy(F.col("actual").alias("label")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("tp")
    )
    by_predicted = confusion.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("n_predicted"))
    joined = by_actual.join(by_predicted, "label", "full_outer").na.fill(0, ["support", "tp", "n_predicted"])
    p = F.when(F.col("n_predicted") > 0, F.lit(100.0) * F.col("tp") / F.col("n_predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.lit(100.0) * F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    scored = joined.select("label", p.alias("precision"), r.alias("recall"), "support")
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return scored.select("label", "precision", "recall", f1.alias("f1"), F.col("support").cast("long"))


def _accuracy(pairs: DataFrame) -> Column:
    return pairs.agg(
        F.lit(100.0) * F.count_if(F.col("actual") == F.col("predicted")) / F.count(F.lit(1))
    ).scalar()


def summary_metrics(pairs: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1, in percent."""
    report = class_report(pairs)
    total = F.sum("support")
    wide = report.agg(
        *[(F.sum(F.col(m) * F.col("support")) / total).alias(m) for m in ("precision", "recall", "f1")]
    ).withColumn("accuracy", _accuracy(pairs))
    return wide.selectExpr(
        "stack(4, 1, 'accuracy', accuracy, 2, 'precision', precision, 3, 'recall', recall, 4, 'f1', f1) "
        "as (ord, metric, value)"
    ).select(F.col("ord").cast("int"), "metric", F.col("value").cast("double"))


def global_metrics(pairs: DataFrame) -> DataFrame:
    """Accuracy, then macro and support-weighted precision, recall and F1, in percent."""
    report = class_report(pairs)
    total = F.sum("support")
    wide = report.agg(
        *[F.avg(m).alias(f"macro_{m}") for m in ("precision", "recall", "f1")],
        *[(F.sum(F.col(m) * F.col("support")) / total).alias(f"weighted_{m}") for m in ("precision", "recall", "f1")],
    ).withColumn("accuracy", _accuracy(pairs))
    names = ["accuracy", "macro_precision", "macro_recall", "macro_f1",
             "weighted_precision", "weighted_recall", "weighted_f1"]
    parts = ", ".join(f"{i + 1}, '{n}', {n}" for i, n in enumerate(names))
    return wide.selectExpr(f"stack(7, {parts}) as (ord, metric, value)").select(
        F.col("ord").cast("int"), "metric", F.col("value").cast("double")
    )
