"""Pipeline stages that tokenize text and convert the terms to count or TF-IDF vectors."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions import text
from fitloom.functions.vectors import from_ml_sparse, sparse_vector
from fitloom.models.classes import numbered_rows
from fitloom.models.classifiers import BINARY_CLASSES, fit_classifier
from fitloom.models.stored import PersistableModel
from fitloom.operators.terms import remove_stop_words, vocabulary

TOKENIZERS = {
    "whitespace": text.whitespace_tokens,
    "words": text.words,
    "content": text.content_terms,
}


@dataclass(eq=False)
class Tokenizer(PersistableModel):
    """Replaces the text ``column`` with ``terms`` using one of the ``TOKENIZERS``. Null text yields no terms."""

    column: str
    kind: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = TOKENIZERS[self.kind](F.coalesce(self.column, F.lit("")))
        return dataset.withColumn("terms", terms).drop(self.column)


@dataclass(eq=False)
class StopWordFilter(PersistableModel):
    """Removes ``stop_words`` from the ``terms`` column. ``key`` must uniquely identify each row."""

    key: str
    stop_words: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return remove_stop_words(dataset, self.key, "terms", self.stop_words)


@dataclass(eq=False)
class BagOfWords(PersistableModel):
    """Adds ``features``, a sparse vector with the count of each ``vocabulary`` entry in ``terms``."""

    vocabulary: list[str]

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            self.vocabulary, inputCol="terms", outputCol="features"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.vocabulary:
            empty_vector = sparse_vector(
                0, F.array().cast("array<int>"), F.array().cast("array<double>")
            )
            return dataset.withColumn("features", empty_vector)
        return SparseFeatureConverter().transform(self._counter.transform(dataset))


def fit_bag_of_words(
    docs_df: DataFrame, stop_words: DataFrame, *, min_df: int, size: int
) -> BagOfWords:
    """Fit a vocabulary of at most ``size`` entries from ``terms``. Stop words are excluded and so never counted."""
    entries = (
        vocabulary(docs_df, "terms", stop_words, min_df=min_df, size=size)
        .select("term_index", "term")
        .collect()
    )
    return BagOfWords([term for _, term in sorted(entries)])


@dataclass(eq=False)
class SparseFeatureConverter(PersistableModel):
    """Converts ``features`` from an MLlib sparse vector to the plain struct that this library's models expect."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", from_ml_sparse("features"))


@dataclass(eq=False)
class MlFeatureConverter(PersistableModel):
    """Converts a dense array ``column`` to the ``features`` vector column that MLlib models expect."""

    column: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", array_to_vector(F.col(self.column)))


def build_hashing_tf(n_features: int, output_col: str = "counts") -> HashingTF:
    """Build a stage that counts ``terms`` in ``n_features`` hash buckets using MurmurHash3."""
    return HashingTF(numFeatures=n_features, inputCol="terms", outputCol=output_col)


def fit_idf(docs_df: DataFrame, *, is_empty: bool) -> Transformer:
    """Fit the IDF stage that rescales ``counts`` into ``features``. With no documents, return a pass-through stage."""
    if is_empty:
        return SQLTransformer(statement="SELECT *, counts AS features FROM __THIS__")
    return IDF(inputCol="counts", outputCol="features").fit(docs_df)


@dataclass(frozen=True)
class TfIdfTrainingSet:
    """Cached TF-IDF ``features`` with a 0/1 ``label``, plus the stages that extract those features from new data."""

    rows: DataFrame
    class_sizes: list[int]
    stages: list[Transformer]

    def fit(self, classifier: Estimator) -> PipelineModel:
        """Fit a classifier and return it with the feature stages as a single ``PipelineModel``."""
        return PipelineModel(
            [*self.stages, fit_classifier(classifier, self.rows, self.class_sizes)]
        )


@contextmanager
def tfidf_training_set(
    train_df: DataFrame,
    tokenizer_stages: Sequence[Transformer],
    n_features: int,
    n_fits: int = 1,
) -> Iterator[TfIdfTrainingSet]:
    """Tokenize and hash ``train_df`` once, and fit the inverse document frequencies on that data only."""
    tf_stages = [*tokenizer_stages, build_hashing_tf(n_features)]
    counts_df = PipelineModel(tf_stages).transform(train_df).select("label", "counts")
    with numbered_rows(
        counts_df, "label", classes=BINARY_CLASSES, n_fits=n_fits
    ) as indexed:
        idf_model = fit_idf(indexed.rows, is_empty=not any(indexed.class_sizes))
        yield TfIdfTrainingSet(
            idf_model.transform(indexed.rows),
            indexed.class_sizes,
            [*tf_stages, idf_model],
        )
