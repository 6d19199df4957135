"""Book corpus text mining: clean-up, sentences, tokens, n-grams, term statistics.

A document is one sentence, identified by (line_id, pos).  Everything up to the
token arrays is a per-row projection; counts, document frequencies and the
vocabulary are hash aggregates combined map-side.  The exact TF-IDF uses a long
(term, weight) table, and the hashed form uses MLlib's HashingTF and IDF, whose
fit is a single distributed aggregate of document frequencies.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedweave.functions.english import clean_text, split_sentences, tokenize
from feedweave.operators.frequent import join_values
from feedweave.session import cut_lineage

DEFAULT_BUCKETS = 1 << 18


def english_stopwords() -> list[str]:
    """The standard English stop-word list shipped with Spark MLlib."""
    return StopWordsRemover.loadDefaultStopWords("english")


def clean_lines(lines: DataFrame) -> DataFrame:
    """(line_id, clean): the ordered English clean-up of each line."""
    return lines.select("line_id", clean_text(F.col("value")).alias("clean"))


def sentences(lines: DataFrame) -> DataFrame:
    """(line_id, pos, sentence): pieces of each clean line, '' and ' ' dropped.

    pos counts pieces before dropping, so it identifies the piece in its line.
    """
    pieces = clean_lines(lines).select("line_id", F.posexplode(split_sentences(F.col("clean"))).alias("pos", "sentence"))
    return pieces.filter(~F.col("sentence").isin("", " ")).select(
        "line_id", F.col("pos").cast("int"), "sentence"
    )


def sentence_lengths(sents: DataFrame) -> DataFrame:
    """Adds length: pieces when split at every single space, empty pieces counted."""
    return sents.withColumn("length", F.size(F.split("sentence", " ", -1)).cast("int"))


def tokens(sents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Adds words: the lower-cased sentence split on white space."""
    return sents.withColumn("words", tokenize(F.col("sentence"), keep_empty))


def remove_stopwords(df: DataFrame, input_col: str = "words", output_col: str = "terms", stopwords=None) -> DataFrame:
    """Drop stop words ignoring case, keeping order and repeats (MLlib StopWordsRemover)."""
    remover = StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=english_stopwords() if stopwords is None else list(stopwords),
        caseSensitive=False,
    )
    return remover.transform(df)


def ngrams(words, n: int):
    """Column: consecutive n-token runs joined by a space; empty when too short."""
    size = F.size(words)
    runs = F.transform(
        F.sequence(F.lit(0), size - n), lambda i: F.array_join(F.slice(words, i + 1, n), " ")
    )
    return F.when(size >= n, runs).otherwise(F.array().cast("array<string>"))


def with_ngrams(df: DataFrame, words: str = "words") -> DataFrame:
    return df.withColumns({"bigrams": ngrams(F.col(words), 2), "trigrams": ngrams(F.col(words), 3)})


def counts(df: DataFrame, array_col: str, name: str) -> DataFrame:
    """(name, n): occurrences of each element over all rows of an array column."""
    return df.select(F.explode(array_col).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def collocations(tokens: DataFrame, words: str = "words") -> DataFrame:
    """(first, second, n, score): neighbouring words that stand together more often than chance.

    n counts the pair, over all sentences; score is the log-likelihood ratio of its two
    by two table: each word there or not, as counted, against what independent words
    would give.  The counts of first and second words come from the counts of pairs.
    """
    ends = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.struct(F.get(words, i - 1).alias("first"), F.get(words, i).alias("second")))
    found = tokens.filter(F.size(words) > 1).select(F.explode(ends).alias("p")).select("p.*")
    pairs = cut_lineage(found.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    a, b = (pairs.groupBy(w).agg(F.sum("n").alias(c), F.count(F.lit(1)).alias(f"{c}_pairs")) for w, c in (("first", "a"), ("second", "b")))
    known = join_values(join_values(pairs, a, "first", "a", total, "second"), b, "second", "b", total, "first")
    n, a, b, every = (F.col(c).cast("double") for c in ("n", "a", "b", "_total"))
    cells = [(n, a * b), (a - n, a * (every - b)), (b - n, (every - a) * b), (every - a - b + n, (every - a) * (every - b))]
    parts = [F.when(seen > 0, seen * F.log(seen * every / F.greatest(chance, F.lit(1e-300)))).otherwise(0.0) for seen, chance in cells]
    scored = known.withColumn("_total", F.lit(total)).filter(n * every > a * b)
    return scored.select("first", "second", "n", (2 * sum(parts[1:], parts[0])).alias("score"))


def vocabulary(terms: DataFrame, array_col: str = "terms") -> DataFrame:
    return terms.select(F.explode(array_col).alias("word")).distinct()


def term_frequencies(terms: DataFrame, array_col: str = "terms") -> DataFrame:
    """(line_id, pos, term, tf): exact counts per sentence."""
    return (
        terms.select("line_id", "pos", F.explode(array_col).alias("term"))
        .groupBy("line_id", "pos", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def smoothed_idf(n_docs: int, df_col: str = "df"):
    return F.log(F.lit(float(n_docs + 1)) / (F.col(df_col) + 1))


def document_frequencies(tf: DataFrame, key: str = "term") -> DataFrame:
    return tf.groupBy(key).agg(F.count(F.lit(1)).alias("df"))


def tf_idf(tf: DataFrame, n_docs: int) -> DataFrame:
    """(line_id, pos, term, tf, df, idf, weight) with idf = ln((N + 1) / (df + 1))."""
    tf = cut_lineage(tf)
    total = tf.count()
    return (
        join_values(tf, document_frequencies(tf), "term", "df", total, "line_id")
        .withColumn("idf", smoothed_idf(n_docs))
        .withColumn("weight", F.col("tf") * F.col("idf"))
        .select("line_id", "pos", "term", "tf", "df", "idf", "weight")
    )


def term_idf(terms: DataFrame, n_docs: int) -> DataFrame:
    """(word, df, idf) for every vocabulary word; sentences, one per row, are the documents."""
    per_doc = terms.select(F.explode(F.array_distinct("terms")).alias("word"))
    return (
        per_doc.groupBy("word")
        .agg(F.count(F.lit(1)).alias("df"))
        .withColumn("idf", smoothed_idf(n_docs))
    )


def top_k(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """(rank, key, value) of the k largest values, ties by key ascending.

    Plans as a per-partition top-k plus one small merge, never a global sort.
    """
    top = df.orderBy(F.desc(value), F.asc(key)).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc(value), F.asc(key))).cast("int").alias("rank"), key, value
    )


def hashing_pipeline(buckets: int = DEFAULT_BUCKETS) -> Pipeline:
    """Stop-word removal, hashed term counts and IDF weighting as one MLlib pipeline."""
    return Pipeline(
        stages=[
            StopWordsRemover(inputCol="words", outputCol="terms", stopWords=english_stopwords(), caseSensitive=False),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=buckets),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0),
        ]
    )


def sparse_parts(vector_col: str, prefix: str):
    """Indices and values of a sparse vector column as arrays (never densified)."""
    raw = F.unwrap_udt(F.col(vector_col))
    return [raw.getField("indices").alias(f"{prefix}_index"), raw.getField("values").alias(f"{prefix}_value")]


def hashed_features(tokens_df: DataFrame, buckets: int = DEFAULT_BUCKETS) -> tuple[DataFrame, PipelineModel]:
    """Fit the hashing pipeline; return (line_id, pos, ..., tf_index, tf_value, tfidf_value) and the model."""
    model = hashing_pipeline(buckets).fit(tokens_df)
    return apply_hashed(model, tokens_df), model


def apply_hashed(model: PipelineModel, tokens_df: DataFrame) -> DataFrame:
    out = model.transform(tokens_df)
    tf_idx, tf_val = sparse_parts("tf", "tf")
    _, tfidf_val = sparse_parts("tfidf", "tfidf")
    return out.select(*tokens_df.columns, "terms", tf_idx.cast("array<int>"), tf_val, tfidf_val)


def hashed_term_counts(tokens_df: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(line_id, pos, bucket, value): HashingTF counts as a long table."""
    terms = remove_stopwords(tokens_df)
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=buckets).transform(terms)
    idx, val = sparse_parts("tf", "tf")
    return tf.select("line_id", "pos", F.inline(F.arrays_zip(idx.alias("bucket"), val.alias("value")))).select(
        "line_id", "pos", F.col("bucket").cast("int"), "value"
    )


def vector_entries(features: DataFrame, index_col: str, value_col: str) -> DataFrame:
    """(line_id, pos, index, value): one row per non-zero entry of stored sparse vectors."""
    return (
        features.select(
            "line_id", "pos", F.inline(F.arrays_zip(F.col(index_col).alias("index"), F.col(value_col).alias("value")))
        )
        .filter(F.col("value") != 0)
        .select("line_id", "pos", F.col("index").cast("int"), "value")
    )


def trigram_rows(cleaned: DataFrame, clean_col: str = "clean", gap: int = 2) -> DataFrame:
    """(line_id, pos, i, len1, len2, len3, label) for every trigram of every piece.

    Pieces of the clean line are not dropped here; label is 1 when both
    neighbouring word-length gaps exceed `gap`.
    """
    pieces = cleaned.select("line_id", F.posexplode(split_sentences(F.col(clean_col))).alias("pos", "piece"))
    words = pieces.select("line_id", F.col("pos").cast("int"), tokenize(F.col("piece")).alias("w"))
    size = F.size("w")
    triples = F.transform(
        F.sequence(F.lit(0), size - 3),
        lambda i: F.struct(
            i.alias("i"),
            F.length(F.element_at("w", i + 1)).alias("len1"),
            F.length(F.element_at("w", i + 2)).alias("len2"),
            F.length(F.element_at("w", i + 3)).alias("len3"),
        ),
    )
    rows = words.filter(size >= 3).select("line_id", "pos", F.inline(triples))
    label = (
        (F.abs(F.col("len2") - F.col("len1")) > gap) & (F.abs(F.col("len3") - F.col("len2")) > gap)
    ).cast("int")
    return rows.select("line_id", "pos", F.col("i").cast("int"), "len1", "len2", "len3", label.alias("label"))


def trigram_lengths(lines: DataFrame, gap: int = 2) -> DataFrame:
    """Trigram word lengths and gap labels of raw book lines (see `trigram_rows`)."""
    return trigram_rows(clean_lines(lines), "clean", gap)
