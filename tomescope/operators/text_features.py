"""Text features for the counterfeit-risk classifier: terms, vocabularies, TF-IDF.

Tokenising and word pairs are array expressions (``regexp_extract_all``,
``filter``, ``zip_with``), so analysis stays in the JVM.  Vocabulary fitting is
one aggregation with map-side combining, and the top-k per field is an
ordered limit, which keeps each partition's top rows before merging.  The fitted
vocabulary is at most ``max_features`` terms per field, which is the size bound
that makes sending it to every task safe.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomescope.sources.tables import new_run_dir, write_table

FIELDS = ("title", "description")
MAX_FEATURES = {"title": 2000, "description": 3000}
MIN_DF = 2
# Tokens: maximal runs of two or more Unicode word characters.
TOKEN_PATTERN = r"(?U)\b\w\w+\b"
# Counterfeit terms whose presence in the description vocabulary is reported.
WATCH_TERMS = (
    "reprint", "unbranded", "bootleg", "pdf", "ebook", "official", "not official",
    "fan translated", "reading edition", "not an official", "not a official",
)


def english_stop_words() -> list[str]:
    """Spark's English stop-word list (181 words, including "not")."""
    return StopWordsRemover.loadDefaultStopWords("english")


def blank(col: Column) -> Column:
    return col.isNull() | col.rlike(r"(?U)^\s*$")


def clean_text_pair(df: DataFrame) -> DataFrame:
    """Drops rows whose title and description are both null or blank; fills the
    remaining nulls with ``""``; other text is left unchanged."""
    keep = ~(blank(F.col("title")) & blank(F.col("description")))
    return df.filter(keep).select(
        "item_id",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        "text_risk_score",
    )


def positive_weight(labelled: DataFrame) -> float | None:
    """Negatives divided by positives (one aggregate row); None without positives."""
    row = labelled.agg(F.count_if(F.col("label") == 0).alias("neg"), F.count_if(F.col("label") == 1).alias("pos")).first()
    return None if not row["pos"] else row["neg"] / row["pos"]


def weak_labels(df: DataFrame) -> DataFrame:
    """label = text_risk_score > 0, and pos_weight = negatives / positives over
    all rows, repeated on every row."""
    labelled = df.withColumn("label", (F.col("text_risk_score") > 0).cast("int"))
    weight = positive_weight(labelled)
    return labelled.withColumn("pos_weight", F.lit(weight).cast("double"))


def tokens(text: Column) -> Column:
    """Lower-case maximal runs of two or more word characters; null text gives []."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def with_pairs(kept: Column) -> Column:
    """The kept tokens followed by every pair of adjacent kept tokens."""
    n = F.size(kept)
    pairs = F.zip_with(
        F.slice(kept, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(kept, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.when(n > 1, F.concat(kept, pairs)).otherwise(kept)


def analyze_fields(df: DataFrame, stop_words: list[str] | None = None, fields: tuple[str, ...] = FIELDS,
                   keep: tuple[str, ...] = ("item_id",)) -> DataFrame:
    """One row per (item_id, field) with the columns of ``keep`` and the field's terms:
    tokens minus stop words, then word pairs.  Stop words are removed by Spark's
    ``StopWordsRemover`` (a hash-set lookup in the JVM) before pairs are formed,
    so a pair never spans a removed word's position as two words."""
    stop_words = english_stop_words() if stop_words is None else stop_words
    per_field = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), tokens(F.col(f)).alias("tokens")) for f in fields])
    ).alias("ft")
    tokenised = df.select(*keep, per_field).select(*keep, "ft.field", "ft.tokens")
    return terms_of(tokenised, stop_words, [*keep, "field"])


def terms_of(tokenised: DataFrame, stop_words: list[str], keep: list[str]) -> DataFrame:
    remover = StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=stop_words, caseSensitive=True)
    return remover.transform(tokenised).select(*keep, with_pairs(F.col("kept")).alias("terms"))


def analyze_distinct_texts(df: DataFrame, stop_words: list[str] | None = None, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """One row per distinct (field, text) with the text's terms, for reports
    that need only the set of terms (null text counts as "").  Repeated texts
    are removed by a distinct, combined map-side, before tokenising, so a feed
    that repeats a listing's text many times tokenises it once."""
    stop_words = english_stop_words() if stop_words is None else stop_words
    per_field = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f), F.lit("")).alias("text")) for f in fields])
    ).alias("ft")
    texts = df.select(per_field).select("ft.field", "ft.text").distinct()
    return terms_of(texts.select("field", tokens(F.col("text")).alias("tokens")), stop_words, ["field"])


def term_counts(analyzed: DataFrame) -> DataFrame:
    """Occurrences of each term per (item_id, field)."""
    return (
        analyzed.select("item_id", "field", F.explode("terms").alias("term"))
        .groupBy("field", "item_id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def fit_vocabulary(analyzed: DataFrame, max_features: dict[str, int] | None = None, min_df: int = MIN_DF) -> DataFrame:
    """Terms seen in at least ``min_df`` rows, the ``max_features`` most frequent
    per field (ties by term), indexed alphabetically, with smoothed IDF
    ``ln((1 + n) / (1 + df)) + 1`` where n is the fitted rows of the field and
    df the rows holding the term.
    Fields without a cap in ``max_features`` are not fitted."""
    max_features = max_features or MAX_FEATURES
    rows = analyzed.groupBy("field").agg(F.count(F.lit(1)).alias("_n"))
    # Each row is one document: its distinct terms, which come first, add one each to the
    # document frequency, and then every occurrence adds to the term's count.  Both feed
    # one aggregate, so only distinct terms per map task are shuffled, never every occurrence.
    documents = analyzed.select("field", "terms", F.array_distinct("terms").alias("_distinct"))
    entries = documents.select("field", F.size("_distinct").alias("_n"), F.posexplode(F.concat("_distinct", "terms")).alias("_at", "term"))
    stats = (
        entries.groupBy("field", "term")
        .agg(F.count_if(F.col("_at") < F.col("_n")).alias("df"), F.count_if(F.col("_at") >= F.col("_n")).alias("term_count"))
        .filter(F.col("df") >= min_df)
    )
    # Top terms per field by count, ties by term: an ordered limit per field,
    # which keeps only each partition's top rows before merging them.
    top = None
    for field, k in max_features.items():
        part = stats.filter(F.col("field") == F.lit(field)).orderBy(F.desc("term_count"), F.asc("term")).limit(k)
        top = part if top is None else top.unionByName(part)
    alpha = Window.partitionBy("field").orderBy("term")
    # Merged: even for a row per field, the driver would build a hash table of 64 MB to send.
    return top.join(rows.hint("merge"), "field").select(
        "field",
        "term",
        (F.row_number().over(alpha) - 1).cast("int").alias("idx"),
        "df",
        "term_count",
        (F.log((1.0 + F.col("_n")) / (1.0 + F.col("df"))) + 1.0).alias("idf"),
    )


def _weighted(counts: Column, words: list[dict]) -> Column:
    """(term, idx, count * idf) of a sparse vector's entries."""
    # Split texts become constants of the plan; a term has no line break.
    terms = F.split(F.lit("\n".join(w["term"] for w in words)), "\n")
    idf = F.split(F.lit(" ".join(repr(w["idf"]) for w in words)), " ").cast("array<double>")
    return F.zip_with(counts["indices"], counts["values"], lambda i, count: F.struct(
        F.get(terms, i).alias("term"), i.alias("idx"), (count * F.get(idf, i)).alias("weight")))


def term_weights(analyzed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each row's known terms as ``weights``: (term, idx, weight) by idx, with ``count * idf`` L2-normalised.

    A row is weighted by itself with the fitted terms at hand, so nothing is shuffled
    and a task holds one row at a time."""
    known: dict[str, list] = {}
    for r in vocabulary.select("field", "term", "idx", "idf").orderBy("field", "idx").collect():  # bounded by MAX_FEATURES
        known.setdefault(r["field"], []).append({"term": r["term"], "idf": r["idf"]})
    weights = F.lit(None).cast("array<struct<term:string,idx:int,weight:double>>")
    counted = analyzed
    for n, (field, words) in enumerate(known.items()):
        of_field = F.col("field") == field
        model = CountVectorizerModel.from_vocabulary([w["term"] for w in words], inputCol=f"_terms{n}", outputCol=f"_counts{n}")
        counted = model.transform(counted.withColumn(f"_terms{n}", F.when(of_field, F.col("terms")).otherwise(F.array().cast("array<string>"))))
        weights = F.when(of_field, _weighted(F.unwrap_udt(f"_counts{n}"), words)).otherwise(weights)
    raw = counted.select("item_id", "field", weights.alias("_raw"))
    norm = F.sqrt(F.aggregate("_raw", F.lit(0.0), lambda total, w: total + w["weight"] * w["weight"]))
    # The array of one makes the norm a variable, which is worked out once a row and not once a term.
    normed = F.transform(F.array(norm), lambda n: F.transform("_raw", lambda w: F.struct(
        w["term"].alias("term"), w["idx"].alias("idx"), (w["weight"] / n).alias("weight"))))
    return raw.select("item_id", "field", normed[0].alias("weights"))


def tfidf(analyzed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``term_weights`` with a row per (item_id, field, term)."""
    return term_weights(analyzed, vocabulary).select("item_id", "field", F.inline("weights"))


def vocabulary_report(vocabulary: DataFrame, watch: tuple[str, ...] = WATCH_TERMS) -> DataFrame:
    sizes = vocabulary.groupBy("field").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("term").contains(" ")).alias("n_bigrams")
    ).select(
        F.lit("size").alias("kind"), "field", F.lit(None).cast("string").alias("term"), "n", "n_bigrams",
        F.lit(None).cast("boolean").alias("present"),
    )
    spark = vocabulary.sparkSession
    watched = spark.createDataFrame([(w,) for w in watch], "term string")
    desc = vocabulary.filter(F.col("field") == "description").select("term", F.lit(True).alias("_hit"))
    marks = watched.join(desc, "term", "left").select(
        F.lit("watch").alias("kind"), F.lit("description").alias("field"), "term",
        F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("n_bigrams"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("present"),
    )
    return sizes.unionByName(marks)


def distinct_terms(analyzed: DataFrame) -> DataFrame:
    """Distinct (field, term); each row's terms are made distinct first, so
    fewer rows reach the aggregate."""
    return analyzed.select("field", F.explode(F.array_distinct("terms")).alias("term")).distinct()


def oov_terms(analyzed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Distinct terms of the texts that the field's vocabulary does not hold."""
    return distinct_terms(analyzed).join(F.broadcast(vocabulary.select("field", "term")), ["field", "term"], "left_anti")


def oov_rate(analyzed: DataFrame, vocabulary: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    terms = distinct_terms(analyzed).join(
        F.broadcast(vocabulary.select("field", "term", F.lit(True).alias("_known"))), ["field", "term"], "left"
    )
    per = terms.groupBy("field").agg(
        F.count(F.lit(1)).alias("distinct_terms"), F.count_if(F.col("_known").isNull()).alias("oov_terms")
    )
    spark = analyzed.sparkSession
    all_fields = spark.createDataFrame([(f,) for f in fields], "field string")
    return all_fields.join(per, "field", "left").select(
        "field",
        F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"),
        F.coalesce("oov_terms", F.lit(0)).cast("long").alias("oov_terms"),
        F.coalesce(F.try_divide(F.col("oov_terms").cast("double"), F.col("distinct_terms").cast("double")), F.lit(0.0)).alias("oov_rate"),
    )


def sorted_rank(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Adds ``_rank`` (0-based position of ``col`` in ascending byte order within
    ``by``) and ``_group_rows``.

    Rows are sorted in range partitions of even size, so a common beginning of many
    values does not fill one task.  A row's rank is its place in the partition plus
    the rows of its group in the partitions before, a table with one row per group
    and partition.  The sorted rows are written to the work folder.
    """
    placed = df.repartitionByRange(*by, col).sortWithinPartitions(*by, col).withColumns(
        {"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
    )
    placed = write_table(placed, f"{new_run_dir(df.sparkSession, 'sorted_rank')}/placed")
    parts = placed.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *by, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*by)).alias("_group_rows"),
    )
    ranked = placed.join(F.broadcast(offsets), [*by, "_part"])
    return ranked.withColumn("_rank", F.col("_offset") + F.col("_at")).drop("_part", "_at", "_offset")


def oov_breakdown(oov: DataFrame, sample: int = 40, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Unigram and bigram counts of the unknown terms per field, and every
    ``max(1, n // sample)``-th term in sorted order."""
    counts = oov.groupBy("field").agg(
        F.count_if(~F.col("term").contains(" ")).alias("n_unigrams"),
        F.count_if(F.col("term").contains(" ")).alias("n_bigrams"),
    )
    spark = oov.sparkSession
    all_fields = spark.createDataFrame([(f,) for f in fields], "field string")
    count_rows = all_fields.join(counts, "field", "left").select(
        "field", F.lit("counts").alias("kind"),
        F.coalesce("n_unigrams", F.lit(0)).cast("long").alias("n_unigrams"),
        F.coalesce("n_bigrams", F.lit(0)).cast("long").alias("n_bigrams"),
        F.lit(None).cast("long").alias("sample_no"), F.lit(None).cast("string").alias("term"),
    )
    ranked = sorted_rank(oov, "term", ["field"])
    step = F.greatest(F.floor(F.col("_group_rows") / F.lit(sample)), F.lit(1))
    samples = ranked.filter(F.col("_rank") % step == 0).select(
        "field", F.lit("sample").alias("kind"), F.lit(None).cast("long").alias("n_unigrams"),
        F.lit(None).cast("long").alias("n_bigrams"), F.col("_rank").cast("long").alias("sample_no"), "term",
    )
    return count_rows.unionByName(samples)
