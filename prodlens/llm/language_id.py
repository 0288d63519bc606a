"""Language identification in two steps.

First the family of languages is predicted, then the languages within it are told
apart by one linear support vector machine per pair, so that close relatives are
separated by what differs between them alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlens.llm.linear_models import Features, fold, labelled_sample, sigmoid
from prodlens.llm.text_arrays import TextBlock, text_blocks

#: Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
UNDETERMINED = "und"
FEATURES = Features(byte_ngrams=(2, 3, 4), fold_case=True)


class LanguageModel:
    """Family scores in the first columns of the weights, then one column per pair."""

    def __init__(self, texts: list[str | None], langs: list[str]):
        family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
        self.langs = sorted(set(langs))
        families = [family_of.get(lang, lang) for lang in self.langs]
        self.families = sorted(set(families))
        self.members = [[i for i, f in enumerate(families) if f == family] for family in self.families]
        self.pairs = [pair for members in self.members for pair in combinations(members, 2)]
        y = np.array([self.langs.index(lang) for lang in langs], np.int64)
        y_family = np.array([self.families.index(f) for f in families], np.int64)[y] if len(y) else y
        table = FEATURES.table(texts)
        one_family = [np.where(y_family == k, 1, -1) for k in range(len(self.families))]
        one_pair = [np.select([y == a, y == b], [1, -1], 0) for a, b in self.pairs]
        parts = [table.fit(np.stack(targets, 1), loss) if targets else (np.zeros((FEATURES.size, 0), np.float32), np.zeros(0))
                 for targets, loss in ((one_family, "logistic"), (one_pair, "hinge"))]
        self.weights, self.bias = np.hstack([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def predict(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language, and how likely it is."""
        margins = FEATURES.scores(block, self.weights) + self.bias
        family = sigmoid(margins[:, : len(self.families)])
        family /= family.sum(axis=1, keepdims=True) + 1e-12
        votes, doubt = np.zeros((block.size, len(self.langs))), np.ones((block.size, len(self.langs)))
        for (a, b), margin in zip(self.pairs, margins[:, len(self.families) :].T):
            first = sigmoid(2 * margin)
            for lang, p in ((a, first), (b, 1 - first)):
                votes[:, lang] += (p > 0.5) + p / len(self.langs)
                doubt[:, lang] = np.minimum(doubt[:, lang], p)
        best_family = family.argmax(axis=1)
        best = np.zeros(block.size, np.int64)
        for k, members in enumerate(self.members):
            here = best_family == k
            best[here] = np.array(members)[votes[here][:, members].argmax(axis=1)]
        rows = np.arange(block.size)
        return best, family[rows, best_family] * doubt[rows, best]


def language_predictor(
    labelled: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = 300
) -> Callable[[pa.Array], Iterator[tuple[int, pa.Array, pa.Array]]]:
    """Learn from ``labelled``; the result gives languages and scores of texts, block by block, with each block's first row."""
    texts, langs = labelled_sample(labelled, None, id_col, text_col, lang_col, per_language)
    model = LanguageModel(texts, langs) if langs else None
    letter = regex.compile(r"\p{L}")

    def predict(column: pa.Array) -> Iterator[tuple[int, pa.Array, pa.Array]]:
        names = np.array([*(model.langs if model else []), UNDETERMINED], object)
        for block in text_blocks(column):
            texts = column.slice(block.first_row, block.size).to_pylist()
            known = np.array([bool(model and t and letter.search(t)) for t in texts], bool)
            best, score = model.predict(block) if model else (np.zeros(block.size, int), np.zeros(block.size))
            yield block.first_row, pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, score, 0.0))

    return predict


def language_column(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Column:
    """The language of each row's text, learnt from ``labelled``; for use on whole rows, whatever their ids."""
    predict = language_predictor(labelled, id_col, text_col, lang_col)

    def languages(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.string()), *(langs for _, langs, _ in predict(texts))])

    # a filter on the result must not make Spark compute it twice
    return F.arrow_udf(languages, T.StringType()).asNondeterministic()(F.col(text_col))


def identify_languages(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = 300,
) -> DataFrame:
    """Predict the language of each document; returns its id, ``lang_pred`` and ``score``.

    The model is learnt from at most ``per_language`` documents per language of
    ``labelled`` (text and a non-NULL language).  A text that is NULL or has no letter is
    ``und`` with score 0, and so is every text if there is nothing to learn from.  Rows
    that repeat an id, or have none, are predicted like any other.
    """
    predict = language_predictor(labelled, id_col, text_col, lang_col, per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, langs, scores in predict(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(langs)), langs, scores], ["id", "lang_pred", "score"])

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(run, "id long, lang_pred string, score double")
        .withColumnRenamed("id", id_col)
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each of ``documents``; every fifth, by checksum, is never learnt from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify_languages(docs, docs.where(fold("doc_id", 5) != 0))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
