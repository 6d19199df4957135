"""Queries of the recipe classifier and the trigram-length classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.operators import ml
from feedweave.session import cut_lineage, run_dir
from feedweave.sources.tables import read_table


def _recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recipes")


def _selected(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.select_classes(_recipes(spark, data_dir))[0]


def recipe_class_select(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recipes of the four time classes with seven float features; incomplete ones go to <out_dir>/rejects."""
    kept, rejected = ml.select_classes(_recipes(spark, data_dir))
    rejected.write.mode("overwrite").parquet(f"{out_dir or run_dir(spark, 'recipes')}/rejects")
    return kept


def recipe_class_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete recipe, with other categories relabelled NotKnown."""
    return ml.relabel_classes(_recipes(spark, data_dir))[0]


def recipe_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class labels: most frequent class first, ties by name."""
    return ml.label_index(_selected(spark, data_dir))


def recipe_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven features as a double array with the class label."""
    return ml.feature_vectors(_selected(spark, data_dir))


def recipe_feature_pca(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Projection of the features onto their first k principal components (rows not centred)."""
    return ml.pca_projection(_selected(spark, data_dir), k)


def recipe_train_test_split(spark: SparkSession, data_dir: str, seed: int = 1111) -> DataFrame:
    """A seeded 80/20 split decided by a hash of RecipeId."""
    return ml.split_by_key(_selected(spark, data_dir), "RecipeId", seed=seed).select("RecipeId", "part")


def recipe_mlp_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Test-split predictions of the PCA + multilayer perceptron model.

    The fitted pipeline (indexer, projection, network) is saved to `model_path`, or to
    `model` in a new folder `recipe-network-*` under the shared working folder;
    `PipelineModel.load` gives the same predictions.
    """
    selected = cut_lineage(_selected(spark, data_dir))
    model, _, test = ml.fit_recipe_network(selected)
    model.write().overwrite().save(model_path or f"{run_dir(spark, 'recipe-network')}/model")
    return ml.predict(model, test)


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split accuracy of the recipe classifier."""
    return ml.accuracy(cut_lineage(recipe_mlp_classifier(spark, data_dir)))


def prediction_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the recipe classifier, and their weighted means."""
    return ml.class_metrics(cut_lineage(recipe_mlp_classifier(spark, data_dir)))


def trigram_length_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Logistic regression on trigram word lengths; training accuracy and majority share.

    The fitted pipeline is saved to `model_path`, or to `model` in a new folder
    `trigram-lengths-*` under the shared working folder.
    """
    lines = read_table(spark, data_dir, "book_lines").select("line_id", "value")
    model = ml.trigram_pipeline().fit(lines)
    model.write().overwrite().save(model_path or f"{run_dir(spark, 'trigram-lengths')}/model")
    predictions = model.transform(lines).select("label", F.col("prediction").cast("int").alias("prediction"))
    return ml.training_report(predictions)
