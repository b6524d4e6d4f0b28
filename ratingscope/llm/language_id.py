"""Language identification with a byte-level recurrent neural network."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm import byte_gru
from ratingscope.llm.arrays import to_byte_buffer
from ratingscope.llm.corpus import unnest_row, text_or_empty, nest_row
from ratingscope.shipping import ship_package

UNDETERMINED = "und"


@dataclass(frozen=True)
class TrainingSettings:
    """Training sample limits and network hyperparameters.

    The sample has at most `max_documents` documents, with up to roughly `max_per_language` per
    language. Each contributes an excerpt of at most `excerpt_bytes`, taken at a random offset.
    """

    max_documents: int = 4000
    max_per_language: int = 1000
    excerpt_bytes: int = 512
    hidden: int = 12
    steps: int = 160
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over `languages`. `network` is None if there was no training data."""

    languages: tuple[str, ...]
    network: byte_gru.ByteGru | None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, its probability averaged over all bytes of the text.

        Reads only the text and requires no shuffle. Null texts and texts without letters get `und`
        with score 0, as do all texts if the model is untrained. Ties are broken alphabetically.
        Duplicate rows are preserved, and existing columns with these names are overwritten.
        """
        prediction = F.col("verdict")
        return unnest_row(
            self._judge(docs), lang_pred=prediction["lang"], score=prediction["score"]
        )

    def keep_recognised(
        self,
        docs: DataFrame,
        min_score: float = 0.4,
        wanted: Collection[str] | None = None,
    ) -> DataFrame:
        """Keep rows scoring at least `min_score` in a `wanted` language (default: any trained one).

        Texts without letters are always dropped. An untrained model keeps all other rows.
        """
        if self.network is None:
            return docs.filter(_has_letter())
        is_wanted = F.col("verdict.lang").isin(
            list(self.languages if wanted is None else wanted)
        )
        scored = self._judge(docs.filter(_has_letter()))
        return unnest_row(
            scored.filter(is_wanted & (F.col("verdict.score") >= min_score))
        )

    def _judge(self, docs: DataFrame) -> DataFrame:
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._verdicts, batches)

        ship_package(docs.sparkSession)
        predict_udf = F.arrow_udf(predict_batches, "lang string, score double")
        text_bytes = F.when(_has_letter(), text_or_empty()).otherwise("").cast("binary")
        return nest_row(docs, predict_udf(text_bytes).alias("verdict"))

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        # An empty text has all-zero probabilities, so argmax picks the first label, UNDETERMINED.
        probabilities = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network is not None:
            probabilities[:, 1:] = self.network.pool(*to_byte_buffer(texts))
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        scores = pa.array(probabilities.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def fit_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a classifier for `lang` on a bounded sample that is independent of partitioning.

    Rows with a null `lang` or no letters are excluded. If none remain, the model is untrained.
    """
    text = text_or_empty().cast("binary")
    size = settings.excerpt_bytes
    row_hash = F.xxhash64(F.lit(settings.seed), "doc_id", text)
    start = F.pmod(row_hash, F.greatest(F.length(text) - size, F.lit(0)) + 1).cast(
        "int"
    )
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        row_hash.alias("draw"),
        F.substring(text, start + 1, size).alias("excerpt"),
    )
    # `turn` approximates a document's random rank within its language without requiring a sort.
    lang_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    sample = (
        labelled.join(F.broadcast(lang_counts.limit(settings.max_documents)), "lang")
        .withColumn("turn", (F.col("draw") / 2.0**64 + 0.5) * F.col("count"))
        .filter(F.col("turn") <= settings.max_per_language)
        .orderBy("turn", "lang")
        .limit(settings.max_documents)
        .collect()
    )
    if not sample:
        return LanguageModel((), None)
    languages, classes = np.unique([row.lang for row in sample], return_inverse=True)
    excerpts = [bytes(row.excerpt) for row in sample]
    network = byte_gru.train(
        excerpts, classes, settings.hidden, settings.steps, settings.seed
    )
    return LanguageModel(tuple(languages.tolist()), network)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")
