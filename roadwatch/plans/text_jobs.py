"""Jobs over the training corpus: tokens, keyword features, labels and the
incident classifier, and the scoring of posts with it."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch import tables
from roadwatch.operators import labels as lb
from roadwatch.operators import posts as ps
from roadwatch.operators import tokens as tk
from roadwatch.operators.classifier import NaiveBayesModel, fit_naive_bayes
from roadwatch.operators.ranking import with_row_index
from roadwatch.operators.sizing import with_fields_once, word_list
from roadwatch.sources.tables_csv import read_csv, write_labels as write_label_csv
from roadwatch.session import kept, scratch_path
from roadwatch.sources.commit import latest_committed, new_run_path

FEATURE_WORDS = 32


@dataclass(frozen=True)
class TextInputs:
    corpus: DataFrame | None  # absent beside a saved model, as is the dictionary
    stop_words: list[str]
    dictionary: DataFrame | None
    vocabulary: tk.Vocabulary


def text_inputs(spark: SparkSession, tables_dir: str, features_dir: str | None = None) -> TextInputs:
    """The tables of the text jobs; the feature words are those saved under
    ``features_dir`` if it is given."""
    if features_dir is None:
        lists = tables.load(spark, tables_dir, tables.KEYWORD_LISTS)
    elif (saved := latest_committed(spark, features_dir)) is None:
        raise FileNotFoundError(f"no committed feature words under {features_dir}")
    else:
        lists = spark.read.parquet(saved)
    corpus = tables.load(spark, tables_dir, tables.CORPUS)
    stops = word_list(tables.load(spark, tables_dir, tables.STOP_WORDS))
    dictionary = tables.load(spark, tables_dir, tables.DICTIONARY_WORDS)
    vocab = tk.feature_vocabulary(lists, dictionary)
    return TextInputs(corpus, stops, dictionary, vocab)


def featurize(docs: DataFrame, inputs: TextInputs, text: str = "text") -> DataFrame:
    """Clean tokens and the keyword vector of every document."""
    cleaned = tk.with_clean_tokens(docs, inputs.stop_words, text=text)
    return tk.with_features(cleaned, inputs.vocabulary)


def ingest_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus, one document per line, numbered by line."""
    return tables.load(spark, tables_dir, tables.CORPUS).select("doc_id", "text")


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alphabetic word tokens of every corpus line."""
    corpus = tables.load(spark, tables_dir, tables.CORPUS)
    return tk.with_post_tokens(corpus).select("doc_id", "tokens")


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without stop words, lower-cased."""
    corpus = tables.load(spark, tables_dir, tables.CORPUS)
    stops = word_list(tables.load(spark, tables_dir, tables.STOP_WORDS))
    return tk.with_clean_tokens(corpus, stops).select("doc_id", "tokens")


def dictionary_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tokens that are valid dictionary words."""
    cleaned = clean_tokens(spark, tables_dir)
    dictionary = tables.load(spark, tables_dir, tables.DICTIONARY_WORDS)
    return tk.keep_dictionary_words(cleaned, dictionary)


def keyword_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32-wide keyword vector of every corpus line."""
    inputs = text_inputs(spark, tables_dir)
    return featurize(inputs.corpus, inputs).select("doc_id", "features")


def _keyword_labels(inputs: TextInputs) -> DataFrame:
    scored = tk.with_score(featurize(inputs.corpus, inputs))
    return lb.keyword_label(scored)


def keyword_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keywords per corpus line."""
    inputs = text_inputs(spark, tables_dir)
    return tk.with_score(featurize(inputs.corpus, inputs)).select("doc_id", "score")


def label_corpus(spark: SparkSession, tables_dir: str, features_dir: str | None = None) -> DataFrame:
    """Keyword label of every corpus line: 1 above two distinct keywords."""
    return _keyword_labels(text_inputs(spark, tables_dir, features_dir)).select("doc_id", "label")


def write_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the keyword labels as a headed CSV keyed by document and read
    back the committed result."""
    out = out_dir or scratch_path(spark, "labels")
    write_label_csv(label_corpus(spark, tables_dir), out)
    return read_csv(spark, latest_committed(spark, out), "doc_id bigint, b int")


def keyword_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents containing each feature word, and whether the dictionary
    knows it."""
    inputs = text_inputs(spark, tables_dir)
    feats = featurize(inputs.corpus, inputs)
    width = len(inputs.vocabulary.words)
    sums = feats.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.sum(F.col("features")[j]).alias(f"d{j}") for j in range(width)])
    per_word = F.array(*[F.struct(F.lit(j).alias("position"), F.lit(w).alias("word"),
                                  F.col(f"d{j}").cast("bigint").alias("documents"),
                                  F.lit(a).alias("in_dictionary"))
                         for j, (w, a) in enumerate(zip(inputs.vocabulary.words,
                                                        inputs.vocabulary.active))])
    return (sums.select("_rows", F.explode(per_word).alias("w"))
            .select("w.position", "w.word", F.coalesce("w.documents", F.lit(0)).alias("documents"),
                    "w.in_dictionary",
                    (F.coalesce("w.documents", F.lit(0)) / F.col("_rows")).cast("double").alias("share")))


def corpus_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that occur on two or more corpus lines."""
    corpus = tables.load(spark, tables_dir, tables.CORPUS)
    return (corpus.groupBy("text").agg(F.count(F.lit(1)).alias("copies"),
                                       F.min("doc_id").alias("first_doc_id"))
            .where(F.col("copies") >= 2))


def ingest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed hand label per document, with its number of copies."""
    return lb.agreed_labels(tables.load(spark, tables_dir, tables.CORPUS_LABELS))


def _hand_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = tables.load(spark, tables_dir, tables.CORPUS).select("doc_id")
    labels = ingest_labels(spark, tables_dir).select("doc_id", "label")
    return corpus.join(labels, "doc_id")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-labelled documents with a reproducible 67/33 split (seed 40)."""
    return lb.split_train_test(_hand_labelled(spark, tables_dir)).select("doc_id", "label", "is_test")


def learn_feature_words(spark: SparkSession, tables_dir: str, features_dir: str | None = None) -> DataFrame:
    """The 32 words that best mark accident posts, learned from the training
    half of the hand labels and saved under ``features_dir``, from where the
    labelling and training jobs take them."""
    features_dir = features_dir or scratch_path(spark, "feature-words")
    train = train_test_split(spark, tables_dir).where(~F.col("is_test"))
    found = kept(lb.telling_words(kept(dictionary_tokens(spark, tables_dir).join(train, "doc_id"), "labelled-tokens"), FEATURE_WORDS), "telling-words")
    found.select(F.lit("features").alias("list"), "position", "word").write.parquet(new_run_path(features_dir))
    return found


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement between the keyword rule and the hand labels."""
    rule = _keyword_labels(text_inputs(spark, tables_dir)).select("doc_id", F.col("label").alias("rule"))
    hand = ingest_labels(spark, tables_dir).select("doc_id", F.col("label").alias("hand"))
    return lb.pair_shares(rule.join(hand, "doc_id"), "hand", "rule")


@dataclass(frozen=True)
class TrainedClassifier:
    inputs: TextInputs
    model: NaiveBayesModel
    labelled: DataFrame | None = None  # absent for a saved model

    def release(self) -> None:
        """Drop the persisted training features once nothing reads them."""
        if self.labelled is not None:
            self.labelled.unpersist()


def train_classifier(spark: SparkSession, tables_dir: str, keyword_rule: bool = False,
                     features_dir: str | None = None) -> TrainedClassifier:
    """Fit the incident classifier on the training split.

    With ``keyword_rule`` the labels are the keyword labels of every corpus
    line instead of the hand labels.  Features are persisted once and used
    for both fitting and evaluation.
    """
    inputs = text_inputs(spark, tables_dir, features_dir)
    if keyword_rule:
        labelled = _keyword_labels(inputs).select("doc_id", "features", "label")
    else:
        hand = ingest_labels(spark, tables_dir).select("doc_id", "label")
        labelled = featurize(inputs.corpus, inputs).select("doc_id", "features").join(hand, "doc_id")
    labelled = lb.split_train_test(labelled).persist(StorageLevel.MEMORY_AND_DISK)
    vocabulary = inputs.vocabulary
    # A word that the dictionary lacks never occurs, so the model stores none.
    words = tuple(w if known else None for w, known in zip(vocabulary.words, vocabulary.active))
    model = replace(fit_naive_bayes(labelled.where(~F.col("is_test")), len(words)), words=words)
    return TrainedClassifier(inputs, model, labelled)


def incident_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> TrainedClassifier:
    """The classifier saved under ``model_dir``; without one, a classifier
    trained on the hand labels.

    A saved classifier brings its own feature words and reads no training
    table.  Where nothing is saved, it fails.
    """
    if model_dir is None:
        return train_classifier(spark, tables_dir)
    model = NaiveBayesModel.load(spark, model_dir)
    stops = word_list(tables.load(spark, tables_dir, tables.STOP_WORDS))
    return TrainedClassifier(TextInputs(None, stops, None, tk.Vocabulary(model.words, tuple(w is not None for w in model.words))), model)


def fit_incident_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters of the naive Bayes model fitted on the hand labels."""
    return train_classifier(spark, tables_dir).model.to_frame(spark)


def _holdout(trained: TrainedClassifier) -> DataFrame:
    test = trained.labelled.where(F.col("is_test"))
    return test.withColumn("prediction", trained.model.predict("features"))


def accuracy_row(trained: TrainedClassifier) -> DataFrame:
    """Training and holdout sizes, correct holdout predictions and accuracy,
    in one aggregation over the persisted features."""
    scored = trained.labelled.withColumn(
        "prediction", F.when(F.col("is_test"), trained.model.predict("features")))
    counts = scored.agg(
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if(F.col("is_test")).alias("test_rows"),
        F.count_if(F.col("is_test") & (F.col("prediction") == F.col("label"))).alias("correct"))
    return counts.withColumn("accuracy", F.when(F.col("test_rows") > 0,
                                                100.0 * F.col("correct") / F.col("test_rows")))


def train_incident_classifier(spark: SparkSession, tables_dir: str, features_dir: str | None = None) -> DataFrame:
    """Holdout accuracy of the classifier trained on the hand labels."""
    return accuracy_row(train_classifier(spark, tables_dir, features_dir=features_dir))


def train_on_keyword_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy of a classifier trained on the keyword labels, which
    measures agreement with the keyword rule rather than real detection."""
    return accuracy_row(train_classifier(spark, tables_dir, keyword_rule=True))


def classifier_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows per (label, prediction)."""
    return lb.pair_shares(_holdout(train_classifier(spark, tables_dir)), "label", "prediction")


def predict_posts(posts: DataFrame, trained: TrainedClassifier) -> DataFrame:
    """Add ``prediction`` from the post text, by the corpus token rules.

    The prediction leaves through a generator, so a later filter on it is
    not pushed below the caller's own filters (such as the area filter):
    only rows that pass those are tokenized and scored.
    """
    feats = featurize(posts, trained.inputs)
    scored = with_fields_once(feats, F.struct(trained.model.predict("features").alias("prediction")))
    return scored.drop("tokens", "features")


def classify_posts(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """A 0/1 accident prediction for every collected post, by the model saved
    under ``model_dir`` if one is given."""
    trained = incident_classifier(spark, tables_dir, model_dir)
    posts = tables.load(spark, tables_dir, tables.POSTS).select("post_id", "text")
    return predict_posts(posts, trained).select("post_id", "prediction")


def score_posts(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Every collected post with the margin by which the model saved under
    ``model_dir`` prefers "accident report", and its decision."""
    trained = incident_classifier(spark, tables_dir, model_dir)
    posts = tables.load(spark, tables_dir, tables.POSTS).select("post_id", "text")
    scored = with_fields_once(featurize(posts, trained.inputs), F.struct(trained.model.margin("features").alias("margin")))
    return scored.select("post_id", "margin", (F.col("margin") > 0).cast("int").alias("prediction"))


def score_posts_with_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the classifier, then score all posts with what was
    saved."""
    model_dir = model_dir or scratch_path(spark, "incident-model")
    trained = train_classifier(spark, tables_dir)
    trained.model.save(spark, model_dir)
    trained.release()
    return score_posts(spark, tables_dir, model_dir)


def located_incidents(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Posts inside the New York box predicted to report an accident, with
    their author and creation time.  The geo filters run before scoring."""
    trained = incident_classifier(spark, tables_dir, model_dir)
    posts = tables.load(spark, tables_dir, tables.POSTS).select("post_id", "user_id", "created_at", "text", "geo")
    inside = ps.within_box(ps.located(posts))
    return predict_posts(inside, trained).where(F.col("prediction") == 1)


def locate_incident_posts(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Coordinates of likely accident reports inside the New York box."""
    return ps.positive_coordinates(located_incidents(spark, tables_dir, model_dir))


def incident_posts_per_day(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Located accident posts per UTC day."""
    found = located_incidents(spark, tables_dir, model_dir)
    return (found.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("post_id").alias("distinct_posts")))


def incident_post_map_points(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Located accident posts as numbered map points with radius 5."""
    # Sorting reads its rows twice, the first time to find the ranges; what was
    # found is stored, so that posts are scored once.
    found = kept(located_incidents(spark, tables_dir, model_dir).select("post_id", "lat", "lon"), "map-points")
    numbered = with_row_index(found, ["post_id", "lat", "lon"], "sno")
    return numbered.select("sno", F.lit(None).cast("string").alias("place"), "lat", "lon",
                           F.lit(5).alias("radius"))
