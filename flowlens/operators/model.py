"""The traffic-class model: feature preparation, label indexing, split, forest, scoring.

Features enter the model as 32-bit floats in a fixed order; a null, NaN,
infinite or overflowing value becomes 0. Class ids number the labels by
descending row count, ties by label text, and the ordered label list is
saved with the model so scoring jobs name predictions without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.numeric import clean_float
from flowlens.schema import BENIGN_CLASS_ID, BENIGN_LABEL, FEATURE_COLUMNS, FOREST_SEED, MAX_BINS, MAX_DEPTH, NUM_TREES, TEST_FRACTION


@cache
def _clean_features() -> dict[str, Column]:
    """Built once, as each small batch of a stream needs them."""
    return {c: clean_float(F.col(c)) for c in FEATURE_COLUMNS}


def cast_features(flows: DataFrame) -> DataFrame:
    """The 21 features as 32-bit floats in place, null and non-finite values as 0."""
    return flows.withColumns(_clean_features())


def feature_array() -> Column:
    """The cleaned features as one array<double> in model order."""
    return F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])


def label_index(flows: DataFrame) -> DataFrame:
    """Per non-null label: its row count and class id, by descending count then label text.

    Labels are counted with a partial aggregate; the ranking window runs over
    one row per label.
    """
    counts = flows.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("flows"))
    order = Window.orderBy(F.col("flows").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def ordered_labels(flows: DataFrame) -> list[str]:
    """The class list in id order: the model metadata saved beside the forest."""
    return [r["label"] for r in label_index(flows).orderBy("label_index").collect()]


def is_test(key: str = "flow_uid", fraction: float = TEST_FRACTION) -> Column:
    """Deterministic 75/25 split on a hash of the row key alone.

    The same key always lands on the same side, whatever the partitioning or
    row order; the 64-bit hash spreads any key range evenly.
    """
    buckets = 1_000_000
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))


def labelled_rows(flows: DataFrame) -> DataFrame:
    """Training candidates: rows with a label, features cleaned."""
    return cast_features(flows.where(F.col("label").isNotNull()))


def indexer(labels: list[str]) -> StringIndexerModel:
    return StringIndexerModel.from_labels(labels, inputCol="label", outputCol="target", handleInvalid="error")


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="error")


def prepared(flows: DataFrame, labels: list[str]) -> DataFrame:
    """Model-ready rows: assembled feature vector and numeric target."""
    return assembler().transform(indexer(labels).transform(labelled_rows(flows)))


def forest(seed: int = FOREST_SEED, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="target",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        impurity="gini",
        bootstrap=True,
        featureSubsetStrategy="auto",
        seed=seed,
    )


@dataclass
class FittedModel:
    """A scoring pipeline (assembler, forest, id-to-name) and its ordered class list."""

    pipeline: PipelineModel
    labels: list[str]

    @property
    def forest(self):
        return self.pipeline.stages[1]

    def score(self, flows: DataFrame) -> DataFrame:
        """Add `prediction` (class id) and `predicted_label` to rows carrying the 21 features."""
        cleaned = cast_features(flows)
        return self.pipeline.transform(cleaned).drop("features", "rawPrediction", "probability")

    def attack_scores(self, flows: DataFrame) -> DataFrame:
        """Add `attack_score`, 1 minus the probability of benign traffic, to rows carrying the 21 features."""
        scored = self.pipeline.transform(cast_features(flows))
        # A model that knows no benign traffic takes everything for an attack.
        benign = F.get(vector_to_array("probability"), F.lit(self.labels.index(BENIGN_LABEL))) if BENIGN_LABEL in self.labels else F.lit(0.0)
        return scored.withColumn("attack_score", F.greatest(1 - benign, F.lit(0.0))).drop("features", "rawPrediction", "probability", "prediction", "predicted_label")

    def save(self, path: str) -> None:
        """Write the pipeline, label list included, replacing whatever was at `path`."""
        self.pipeline.write().overwrite().save(path)

    @staticmethod
    def load(path: str) -> "FittedModel":
        pipeline = PipelineModel.load(path)
        return FittedModel(pipeline, list(pipeline.stages[2].getLabels()))


def class_dictionary(spark: SparkSession, labels: list[str]) -> DataFrame:
    """(class_id, label) of a model's labels, with benign traffic under the id that the reports take for it."""
    attacks = [(i, label) for i, label in enumerate((l for l in labels if l != BENIGN_LABEL), BENIGN_CLASS_ID + 1)]
    return spark.createDataFrame([(BENIGN_CLASS_ID, BENIGN_LABEL), *attacks], "class_id int, label string")


def fit(train_rows: DataFrame, labels: list[str], seed: int = FOREST_SEED, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> FittedModel:
    """Fit the forest on prepared training rows, kept in memory for the passes the fit makes."""
    data = train_rows.select("features", "target").persist()
    try:
        model = forest(seed, num_trees, max_depth).fit(data)
    finally:
        data.unpersist()
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return FittedModel(PipelineModel([assembler(), model, to_name]), labels)


def spread_by_key(rows: DataFrame, partitions: int, key: str = "flow_uid") -> DataFrame:
    """Hash-partition rows on their key and order each partition by it.

    The forest's bootstrap draws depend on which rows share a partition and
    in what order, so a layout fixed by the key alone makes a fit with the
    same seed repeatable however the input files were split; it also spreads
    a training set stored in few large files over every core.
    """
    return rows.repartition(int(partitions), key).sortWithinPartitions(key)


def train(
    flows: DataFrame, seed: int = FOREST_SEED, num_trees: int = NUM_TREES, partitions: int | None = None
) -> tuple[FittedModel, DataFrame]:
    """Index labels over all labelled rows, split, fit on the training side.

    Returns the model and the labelled rows with `is_test`.
    """
    labels = ordered_labels(flows)
    rows = prepared(flows, labels).withColumn("is_test", is_test())
    spark = flows.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism, flows.rdd.getNumPartitions())
    model = fit(spread_by_key(rows.where(~F.col("is_test")), parts), labels, seed, num_trees)
    return model, rows


def describe_forest(model: FittedModel) -> dict:
    rf = model.forest
    return {
        "num_trees": int(rf.getNumTrees),
        "max_depth": int(max(t.depth for t in rf.trees)),
        "num_features": int(rf.numFeatures),
        "num_classes": int(rf.numClasses),
    }
