"""Model jobs: the recipe class network and the trigram-length logistic classifier.

Fitting is MLlib: every optimiser step is one distributed aggregate, and the
driver only holds model coefficients.  Metrics are computed as DataFrame
aggregates over the prediction table, never by collecting predictions.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import PCA, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedweave.functions.english import clean_text
from feedweave.functions.numbers import parse_decimal
from feedweave.operators.text import trigram_rows

# The four preparation-time classes kept by the recipe job.
RECIPE_CLASSES = ["< 15 Mins", "< 30 Mins", "< 60 Mins", "< 4 Hours"]
RECIPE_FEATURES = [
    "Calories",
    "CholesterolContent",
    "CarbohydrateContent",
    "SugarContent",
    "ProteinContent",
    "RecipeServings",
    "HighScore",
]
MLP_LAYERS = [4, 10, 12, 15, 12, 10, 4]
UNKNOWN_CLASS = "NotKnown"


def _typed_features(df: DataFrame) -> DataFrame:
    return df.withColumns({c: parse_decimal(F.col(c)).cast("float") for c in RECIPE_FEATURES})


def _complete() -> F.Column:
    cond = F.lit(True)
    for c in RECIPE_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def select_classes(recipes: DataFrame, classes: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): recipes of the given classes with seven float features.

    Rows of those classes with a missing or unreadable feature are rejected
    with a reason instead of aborting vector assembly later.
    """
    classes = RECIPE_CLASSES if classes is None else classes
    typed = _typed_features(recipes.filter(F.col("RecipeCategory").isin(classes)))
    cols = ["RecipeId", "RecipeCategory", *RECIPE_FEATURES]
    kept = typed.filter(_complete()).select(*cols)
    rejected = typed.filter(~_complete()).select(*cols, F.lit("missing feature").alias("reason"))
    return kept, rejected


def relabel_classes(recipes: DataFrame, classes: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): every recipe, categories outside `classes` renamed NotKnown."""
    classes = RECIPE_CLASSES if classes is None else classes
    relabelled = recipes.withColumn(
        "RecipeCategory",
        F.when(F.col("RecipeCategory").isin(classes), F.col("RecipeCategory")).otherwise(F.lit(UNKNOWN_CLASS)),
    )
    typed = _typed_features(relabelled)
    cols = ["RecipeId", "RecipeCategory", *RECIPE_FEATURES]
    return (
        typed.filter(_complete()).select(*cols),
        typed.filter(~_complete()).select(*cols, F.lit("missing feature").alias("reason")),
    )


def label_index(selected: DataFrame, label_col: str = "RecipeCategory") -> DataFrame:
    """(category, n, label): most frequent first, ties in code-point order.

    Same order as StringIndexer's frequencyDesc; the window runs over the small
    per-category table only.
    """
    per = selected.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(label_col))
    return per.select(label_col, "n", (F.row_number().over(w) - 1).cast("int").alias("label"))


def label_indexer(label_col: str = "RecipeCategory") -> StringIndexer:
    return StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="frequencyDesc")


def feature_assembler(output_col: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=RECIPE_FEATURES, outputCol=output_col, handleInvalid="error")


def feature_vectors(selected: DataFrame) -> DataFrame:
    """(RecipeId, label, features array<double>) with labels from `label_index`."""
    labels = label_index(selected)
    return selected.join(F.broadcast(labels.select("RecipeCategory", "label")), "RecipeCategory").select(
        "RecipeId", "label", F.array(*[F.col(c).cast("double") for c in RECIPE_FEATURES]).alias("features")
    )


def pca_projection(selected: DataFrame, k: int = 4) -> DataFrame:
    """(RecipeId, pc1..pck): uncentred features times the top-k covariance eigenvectors."""
    vec = feature_assembler("features").transform(selected)
    model = PCA(k=k, inputCol="features", outputCol="pca").fit(vec)
    arr = vector_to_array(F.col("pca"))
    return model.transform(vec).select("RecipeId", *[arr[i].alias(f"pc{i + 1}") for i in range(k)])


def split_by_key(df: DataFrame, key: str, weights=(0.8, 0.2), seed: int = 1111, names=("train", "test")) -> DataFrame:
    """Adds `part`: a seeded split decided by a hash of `key`.

    Unlike randomSplit, the assignment depends only on the key and the seed,
    so it is the same whatever the partitioning or the order of rows.
    """
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    part = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        part = F.when(u < bound, F.lit(name)).otherwise(part)
    return df.withColumn("part", part)


def fit_recipe_network(
    selected: DataFrame, k: int = 4, layers: list[int] | None = None, seed: int = 1111, max_iter: int = 100
) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit indexer (all rows), PCA and network (training rows); return (model, train, test).

    The projection's scores are standardised (fitted on the training rows)
    before the network so that its sigmoid units do not saturate on raw
    calorie-scale values.
    """
    layers = MLP_LAYERS if layers is None else layers
    indexer = label_indexer().fit(selected)
    parted = split_by_key(selected, "RecipeId", seed=seed)
    train = parted.filter(F.col("part") == "train")
    test = parted.filter(F.col("part") == "test")
    fitted = Pipeline(
        stages=[
            indexer,
            feature_assembler("features"),
            PCA(k=k, inputCol="features", outputCol="pca"),
            StandardScaler(inputCol="pca", outputCol="pca_scaled", withMean=True, withStd=True),
            MultilayerPerceptronClassifier(
                featuresCol="pca_scaled", labelCol="label", layers=layers, maxIter=max_iter, blockSize=128, seed=seed
            ),
        ]
    ).fit(train)
    return fitted, train, test


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(RecipeId, label, prediction) as integers."""
    return model.transform(rows).select(
        "RecipeId", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: n, correct, accuracy (null when n = 0)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).select("n", "correct", F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"))


def class_metrics(predictions: DataFrame) -> DataFrame:
    """Per-label support, precision, recall, F1, plus a label-null row of support-weighted means."""
    truth = predictions.groupBy(F.col("label").alias("c")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("prediction") == F.col("label")).alias("correct")
    )
    predicted = predictions.groupBy(F.col("prediction").alias("c")).agg(F.count(F.lit(1)).alias("predicted"))
    per = truth.join(predicted, "c", "full").fillna(0, subset=["support", "correct", "predicted"])
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(0.0)
    per = per.select(
        F.col("c").cast("int").alias("label"), "support", precision.alias("precision"), recall.alias("recall")
    )
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    per = per.withColumn("f1", f1)
    total = per.agg(
        F.lit(None).cast("int").alias("label"),
        F.sum("support").alias("support"),
        *[
            (F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(m)
            for m in ("precision", "recall", "f1")
        ],
    )
    return per.unionByName(total)


class EnglishCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage applying the ordered English clean-up to a text column."""

    @keyword_only
    def __init__(self, inputCol: str = "value", outputCol: str = "clean"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), clean_text(F.col(self.getInputCol())))


class TrigramLengthFeatures(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: clean lines -> one row per trigram with word lengths and gap label."""

    gap = Param(Params._dummy(), "gap", "length gap both neighbours must exceed", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "clean", gap: int = 2):
        super().__init__()
        self._setDefault(gap=2)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return trigram_rows(dataset, self.getInputCol(), self.getOrDefault(self.gap))


def trigram_pipeline(max_iter: int = 10, gap: int = 2) -> Pipeline:
    """Clean-up and trigram stages, then logistic regression on len1 and len2."""
    return Pipeline(
        stages=[
            EnglishCleaner(inputCol="value", outputCol="clean"),
            TrigramLengthFeatures(inputCol="clean", gap=gap),
            VectorAssembler(inputCols=["len1", "len2"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.0, threshold=0.5),
        ]
    )


def training_report(predictions: DataFrame) -> DataFrame:
    """One row: n_rows, accuracy on the training rows, and the majority label's share."""
    per_label = predictions.groupBy("label").agg(
        F.count(F.lit(1)).alias("k"), F.count_if(F.col("prediction") == F.col("label")).alias("c")
    )
    return per_label.agg(
        F.sum("k").alias("n_rows"),
        (F.sum("c") / F.sum("k")).alias("accuracy"),
        (F.max("k") / F.sum("k")).alias("majority"),
    )
