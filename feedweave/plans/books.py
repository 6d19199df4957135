"""Queries over the English book corpus (one row per line of text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.operators import text as tx
from feedweave.session import read_back, run_dir
from feedweave.sources.tables import read_table, spread


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "book_lines").select("line_id", "value"))


def _sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.sentences(_lines(spark, data_dir))


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.tokens(_sentences(spark, data_dir))


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.remove_stopwords(_tokens(spark, data_dir))


def book_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line after the ordered English clean-up."""
    return tx.clean_lines(_lines(spark, data_dir))


def book_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence pieces of each clean line; '' and ' ' pieces dropped, positions kept."""
    return _sentences(spark, data_dir)


def sentence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of single-space separated pieces of each sentence, empty pieces included."""
    return tx.sentence_lengths(_sentences(spark, data_dir)).select("line_id", "pos", "length")


def sentence_tokens(spark: SparkSession, data_dir: str, keep_empty: bool = False) -> DataFrame:
    """Lower-cased white-space tokens of each sentence."""
    return tx.tokens(_sentences(spark, data_dir), keep_empty).select("line_id", "pos", "words")


def stopword_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence tokens without English stop words, order and repeats kept."""
    return _terms(spark, data_dir).select("line_id", "pos", F.col("terms").alias("words"))


def sentence_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word bigrams and trigrams within each sentence."""
    return tx.with_ngrams(_tokens(spark, data_dir)).select("line_id", "pos", "bigrams", "trigrams")


def book_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every token over the corpus, stop words included."""
    return tx.counts(_tokens(spark, data_dir), "words", "word")


def book_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every trigram over the corpus."""
    tri = _tokens(spark, data_dir).select(tx.ngrams(F.col("words"), 3).alias("trigrams"))
    return tx.counts(tri, "trigrams", "ngram")


def book_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens left after stop-word removal."""
    return tx.vocabulary(_terms(spark, data_dir))


def sentence_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact term counts per sentence after stop-word removal."""
    return tx.term_frequencies(_terms(spark, data_dir))


def sentence_hashed_tf(spark: SparkSession, data_dir: str, buckets: int = tx.DEFAULT_BUCKETS) -> DataFrame:
    """Term counts per sentence folded into hash buckets (MurmurHash3, as MLlib hashes)."""
    return tx.hashed_term_counts(_tokens(spark, data_dir), buckets)


def _sentence_count(spark: SparkSession, data_dir: str) -> int:
    return _sentences(spark, data_dir).count()


def sentence_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every term in every sentence with smoothed natural-log IDF."""
    n_docs = _sentence_count(spark, data_dir)
    return tx.tf_idf(tx.term_frequencies(_terms(spark, data_dir)), n_docs)


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of each vocabulary word, sentences being the documents."""
    n_docs = _sentence_count(spark, data_dir)
    return tx.term_idf(_terms(spark, data_dir), n_docs)


def word_cloud_terms(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k rarest words by IDF, the input of a word cloud."""
    return tx.top_k(term_idf(spark, data_dir).select("word", "idf"), "idf", "word", k).select("rank", "word", "idf")


def book_ngram_report(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent words and trigrams."""
    words = tx.top_k(book_word_counts(spark, data_dir).withColumnRenamed("word", "term"), "n", "term", k)
    tris = tx.top_k(book_trigram_counts(spark, data_dir).withColumnRenamed("ngram", "term"), "n", "term", k)
    return words.select(F.lit("word").alias("kind"), "rank", "term", "n").unionByName(
        tris.select(F.lit("trigram").alias("kind"), "rank", "term", "n")
    )


def book_tfidf_features(
    spark: SparkSession, data_dir: str, out_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Sentences with lengths, tokens, terms and hashed TF / TF-IDF vectors as arrays.

    The feature rows are written to `out_path` as Parquet (replacing an earlier run) and
    read back.  The fitted hashing and weighting stages are saved to `model_path`;
    `PipelineModel.load` gives them back.  Without paths both lie in a new folder
    `tfidf-*` under the shared working folder.
    """
    folder = run_dir(spark, "tfidf")
    toks = tx.tokens(tx.sentence_lengths(_sentences(spark, data_dir)))
    features, model = tx.hashed_features(toks)
    model.write().overwrite().save(model_path or f"{folder}/model")
    features.write.mode("overwrite").parquet(out_path or f"{folder}/features")
    return read_back(out_path or f"{folder}/features", features).select(
        "line_id", "pos", "sentence", "length", "words", "terms", "tf_index", "tf_value", "tfidf_value"
    )


def sparse_vector_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of the stored TF-IDF vectors, one row each."""
    return tx.vector_entries(book_tfidf_features(spark, data_dir), "tf_index", "tfidf_value")


def book_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs that stand together more often than chance, with their log-likelihood ratio."""
    return tx.collocations(_tokens(spark, data_dir))


def trigram_length_features(spark: SparkSession, data_dir: str, gap: int = 2) -> DataFrame:
    """Word lengths of every trigram and whether both neighbouring length gaps exceed `gap`."""
    return tx.trigram_lengths(_lines(spark, data_dir), gap)
