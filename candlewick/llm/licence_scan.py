"""Licence scan: which licence families the paragraphs of each document declare.

A logistic regression on hashed word n-grams (one to three words) is trained on the published
notices of each family, on parts of them, on notices amid corpus words, and on a bounded sample of corpus paragraphs as the
unknown class. How sure the classifier must be is calibrated on sampled paragraphs it has not
seen. A prediction is then confirmed by comparison with the family's notices: at least 0.8 of the
word pairs of one notice must occur in the paragraph, or the other way round.

Lines of more than WINDOW words are judged in windows that overlap by half, so that surrounding text
does not outvote a notice. Only windows that the comparison could confirm go through the classifier:
leaving out certain words of a notice leaves too few of its pairs, so one of those must be there.

Everything runs on DataFrame columns and Spark's own feature transformers, in one pass over the
corpus. Only confirmed paragraphs leave it.

Defined results: paragraphs are lines; NULL and empty texts have none; a family
is reported once for each line that has it; an empty table gives no rows; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections import Counter

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.licence_texts import LICENCE_NOTICES
from candlewick.llm.stored import stored
from candlewick.storage import table_path

UNKNOWN = "unknown"
FEATURES = 1 << 16
#: At most this many corpus paragraphs stand for the unknown class in training and calibration.
SAMPLE = 4000
#: Share of unseen unknown paragraphs that must stay below the confidence asked for.
CALIBRATED = 0.999
SIMILARITY = 0.8
WINDOW = 60
WORD_PAIRS = "transform(sequence(1, size(words) - 1), i -> concat(words[i - 1], ' ', words[i]))"


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (its number from 0), ``said`` and its normalised ``words``."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("paragraph", "said"))
    return rows.where(F.col("said").rlike(r"[\p{L}\p{N}]")).withColumn("words", _words(F.col("said")))


def notices(spark: SparkSession) -> DataFrame:
    """The published notices: ``family``, ``number`` and ``words``."""
    rows = [(family, number, text) for family, texts in LICENCE_NOTICES.items() for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "family string, number int, said string").withColumn("words", _words(F.col("said")))


def telling_words(spark: SparkSession, similarity: float = SIMILARITY) -> list[str]:
    """Words of which a text of at least WINDOW words has one, if it is alike to a notice."""
    texts = [row.words for row in notices(spark).collect()]
    common = Counter(word for words in texts for word in set(words))
    told: set[str] = set()
    for words in texts:
        pairs = set(zip(words, words[1:]))
        spared = len(pairs) - similarity * min(len(pairs), WINDOW - 1)
        # Long words that many notices have are rare elsewhere and make the list short.
        for word in sorted(set(words), key=lambda w: (len(w) < 6, -common[w], w)):
            if sum(not told.isdisjoint(pair) for pair in pairs) > spared:
                break
            told.add(word)
    return sorted(told)


def windows(rows: DataFrame, telling: list[str]) -> DataFrame:
    """Short paragraphs as they are, and of long ones each window with a telling word."""
    size = F.size("words")
    starts = F.sequence(F.lit(1), size - WINDOW // 2, F.lit(WINDOW // 2))
    cut = F.transform(starts, lambda start: F.slice("words", F.least(start, size - WINDOW + 1), WINDOW))
    cut = F.filter(cut, lambda window: F.arrays_overlap(window, F.lit(telling)))
    parts = F.when(size <= WINDOW, F.array("words")).when(F.arrays_overlap("words", F.lit(telling)), cut)
    return rows.select("doc_id", "paragraph", "said", F.explode(parts).alias("words"))


def train(docs: DataFrame, families: list[str]) -> tuple[PipelineModel, float]:
    """The classifier and the least confidence at which it may name a family."""
    known = notices(docs.sparkSession)
    # Parts of a notice teach the classifier to know it when lines are cut or joined.
    half = F.greatest(F.lit(4), F.ceil(F.size("words") / 2)).cast("int")
    parts = known.select("family", F.explode(F.array("words", F.slice("words", 1, half), F.expr("slice(words, -least(size(words), greatest(4, ceil(size(words) / 2))), size(words))"))).alias("words"))
    # Every document has a paragraph or so: a few times as many documents as paragraphs asked for will do.
    share = min(1.0, 4 * SAMPLE / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = paragraphs(picked).orderBy(F.xxhash64("doc_id", "paragraph")).limit(SAMPLE).select(F.slice("words", 1, WINDOW).alias("words"))
    telling = F.array_contains("words", "license").__or__(F.array_contains("words", "licensed"))
    sample = stored(sample.where(~telling).withColumn("seen", F.xxhash64("words") % 2 == 0), "licence-sample")
    number = F.array_position(F.lit([UNKNOWN, *families]), F.col("family")) - 1
    # Notices amid corpus words teach it to know them in windows of long lines.
    texts = known.withColumn("place", F.row_number().over(Window.orderBy("family", "number")) - 1)
    among = sample.where("seen").withColumn("place", F.pmod(F.xxhash64(F.lit("place"), "words"), F.lit(sum(map(len, LICENCE_NOTICES.values())))))
    room = F.greatest(F.lit(0), WINDOW - F.size(texts["words"]))
    amid = F.concat(F.slice(among["words"], 1, F.floor(room / 2).cast("int")), texts["words"], F.slice(among["words"], F.floor(room / 2).cast("int") + 1, room))
    parts = parts.withColumn("weight", F.lit(20.0)).unionAll(among.join(F.broadcast(texts), "place").select("family", amid, F.lit(1.0)))
    rows = parts.select("words", number.cast("double").alias("label"), "weight")
    rows = rows.unionAll(sample.where("seen").select("words", F.lit(0.0), F.lit(1.0)))
    stages = [
        NGram(n=2, inputCol="words", outputCol="pairs"),
        NGram(n=3, inputCol="words", outputCol="triples"),
        SQLTransformer(statement="SELECT *, concat(words, pairs, triples) AS grams FROM __THIS__"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, weightCol="weight"),
    ]
    model = Pipeline(stages=stages).fit(rows)
    unseen = model.transform(sample.where("not seen"))
    sure = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
    least = unseen.agg(F.percentile(sure, CALIBRATED)).first()[0]
    return model, max(least or 0.0, 0.5)


def scan_licences(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Confirmed notices: ``doc_id``, ``paragraph``, ``family``, ``confidence``, ``similarity``, ``said``."""
    families = list(LICENCE_NOTICES)
    model, least = train(docs, families)
    scored = model.transform(windows(paragraphs(docs), telling_words(docs.sparkSession, similarity)))
    likely = scored.where("prediction > 0").select(
        "doc_id",
        "paragraph",
        "said",
        F.element_at(F.lit(families), F.col("prediction").cast("int")).alias("family"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        F.array_distinct(F.expr(WORD_PAIRS)).alias("pairs"),
    )
    likely = likely.where(F.col("confidence") >= least)
    # A few dozen published notices, whatever the corpus holds.
    templates = F.broadcast(notices(docs.sparkSession).select("family", F.array_distinct(F.expr(WORD_PAIRS)).alias("notice")))
    shared = F.size(F.array_intersect("pairs", "notice")) / F.least(F.size("pairs"), F.size("notice"))
    compared = likely.join(templates, "family").withColumn("similarity", shared).where(F.col("similarity") >= similarity)
    best = compared.groupBy("doc_id", "paragraph", "family", "said").agg(F.max("confidence").alias("confidence"), F.max("similarity").alias("similarity"))
    return best.select("doc_id", "paragraph", "family", "confidence", "similarity", "said")


def licences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return scan_licences(spark.read.parquet(table_path(tables_dir, "documents")))
