"""Text classifiers: language, quality and toxicity.

Each is a linear model over hashed features, fitted on a bounded sample of
labelled rows and then applied to every text. A model is a few thousand
weights, so it travels with the tasks and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.llm.ftrl import LinearModel, fit
from airprox.llm.samples import sampled
from airprox.llm.texts import annotate, quoted, ship_package, views
from airprox.llm.words import NOT_ALPHANUMERIC, byte_table, hash_spans, hash_windows, mix, spans

#: Labelled rows that a model is fitted on, at most (about).
SAMPLE_ROWS = 8000

Features = Callable[[np.ndarray], np.ndarray]


def _bucket(hashes: list[np.ndarray], size: int) -> np.ndarray:
    return np.unique(np.concatenate(hashes) & np.uint64(size - 1)).astype(np.int32)


# --- features ---------------------------------------------------------------

TOXICITY_SIZE = 1 << 20
QUALITY_SIZE = 1 << 18
_UPPER, _LOWER = byte_table(bytes(range(65, 91))), byte_table(bytes(range(97, 123)))


def toxicity_features(text: np.ndarray) -> np.ndarray:
    """Words, stems, word pairs and pairs with one word between them.

    Words are runs of letters and digits in lower case. A stem is a word's
    first four, five or six bytes, which carries an inflected insult.
    """
    starts, ends = spans(text, NOT_ALPHANUMERIC)
    if not len(starts):
        return np.empty(0, dtype=np.int32)
    words = hash_spans(text, starts, ends, fold_case=True)
    parts = [words, hash_windows(words, 2), mix(words[:-2] + np.uint64(3) * words[2:])]
    for length in (4, 5, 6):
        long = ends - starts > length
        parts.append(hash_spans(text, starts[long], starts[long] + length, fold_case=True) + np.uint64(length))
    return _bucket(parts, TOXICITY_SIZE)


def quality_features(text: np.ndarray) -> np.ndarray:
    """Runs of one and two words, and of one to three word shapes.

    A word's shape is its use of capitals, its last mark if that is no
    letter or digit, and whether it repeats the word before it.
    """
    starts, ends = spans(text)
    if not len(starts):
        return np.empty(0, dtype=np.int32)
    words = hash_spans(text, starts, ends, fold_case=True)
    seen = [np.append(0, np.cumsum(table[text])) for table in (_UPPER, _LOWER)]
    upper, lower = (s[ends] - s[starts] for s in seen)
    last = text[ends - 1].astype(np.uint64) * NOT_ALPHANUMERIC[text[ends - 1]]
    repeats = np.append(False, words[1:] == words[:-1])
    capitals = (upper > 0).astype(np.uint64) + np.uint64(2) * (upper > 1) + np.uint64(4) * (lower > 0)
    shapes = mix(last + np.uint64(256) * capitals + np.uint64(2048) * repeats)
    return _bucket(
        [words, hash_windows(words, 2), shapes, hash_windows(shapes, 2), hash_windows(shapes, 3)], QUALITY_SIZE
    )


# --- binary classifiers -----------------------------------------------------


def fit_binary(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    features: Features,
    size: int,
    doc_id: str = "doc_id",
    text: str = "text",
    rows: int = SAMPLE_ROWS,
    **options: float,
) -> LinearModel:
    """Fit on about ``rows`` of the labelled documents, chosen by their id's
    hash, in their natural proportion of labels.

    Rows without an id or label are left out; a document labelled both ways
    counts as the higher one.
    """
    known = (
        labels.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(label)).cast("int").alias("y"))
        .dropna()
        .groupBy("id")
        .agg(F.max("y").alias("y"))
        .withColumn("all", F.lit(0))
    )
    chosen = sampled(known, "id", "all", rows)
    texts = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).alias("text"))
    found = _collect(texts.join(F.broadcast(chosen), "id"), ["id", "y"], features)
    return fit([(f, 1.0) for f in found["x"]], found["y"], size, **options)


def _collect(rows: DataFrame, keep: list[str], features: Features) -> dict[str, list]:
    """The sample's features, in an order that is mixed but always the same."""

    def make():
        return lambda texts: [(features(_bytes(t)).tobytes(),) for t in texts]

    found = annotate(rows, "text", keep, "made", "x binary", make)
    table = found.select(*keep, "made.x").toArrow().to_pydict()
    order = sorted(range(len(table["id"])), key=lambda i: (table["id"][i], table["x"][i]))
    order = np.random.default_rng(1).permutation(order).tolist() if order else []
    out = {c: [table[c][i] for i in order] for c in keep}
    return out | {"x": [np.frombuffer(table["x"][i], dtype=np.int32) for i in order]}


def _bytes(text: np.ndarray | None) -> np.ndarray:
    return np.empty(0, dtype=np.uint8) if text is None else text


def score_binary(
    docs: DataFrame, model: LinearModel, features: Features, text: str = "text", keep: list[str] | None = None,
    into: str = "scored",
) -> DataFrame:
    """Probability of label 1 for every text, as ``into.score``.

    One row per input row. A null or empty text gets the score of a text
    without features. A model that saw only one label gives 0 or 1, and one
    fitted on no rows gives 0.
    """
    one = model.classes.index(1) if 1 in model.classes else None

    def make():
        table = model.dense()

        def score(t: np.ndarray | None) -> tuple[float]:
            if one is None:
                return (0.0,)
            return (float(model.probabilities(table, features(_bytes(t)))[one]),)

        return lambda texts: [score(t) for t in texts]

    return annotate(docs, text, docs.columns if keep is None else keep, into, "score double", make)


def fit_quality(docs: DataFrame, labels: DataFrame, **options) -> LinearModel:
    """Fit label ``quality`` on word and word-shape features."""
    return fit_binary(docs, labels, "quality", quality_features, QUALITY_SIZE, **{"l1": 0.5, **options})


def score_quality(docs: DataFrame, model: LinearModel, **options) -> DataFrame:
    return score_binary(docs, model, quality_features, **options)


def fit_toxicity(docs: DataFrame, labels: DataFrame, **options) -> LinearModel:
    """Fit label ``toxic``; the strong L1 penalty keeps a few hundred weights."""
    return fit_binary(docs, labels, "toxic", toxicity_features, TOXICITY_SIZE, **{"l1": 3.0, "alpha": 1.0, **options})


def score_toxicity(docs: DataFrame, model: LinearModel, **options) -> DataFrame:
    return score_binary(docs, model, toxicity_features, **options)


# --- language ---------------------------------------------------------------

LANGUAGE_SIZE = 1 << 14
#: ASCII letters as they are, everything else as a space.
_LETTER = np.array([c if chr(c).isalpha() else 32 for c in range(128)], dtype=np.uint32)


def gram_counts(text: np.ndarray) -> np.ndarray:
    """Counts of hashed runs of one to four characters of the text in lower
    case, where ASCII white space, digits and marks all read as a space."""
    characters = np.frombuffer(text.tobytes().decode().lower().encode("utf-32-le"), dtype=np.uint32)
    folded = np.where(characters < 128, _LETTER[np.minimum(characters, 127)], characters)
    grams, hashed = folded, []
    for n in range(1, 1 + min(4, len(folded))):
        hashed.append((grams * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(18))
        grams = grams[:-1] * np.uint32(0x01000193) + folded[n:]
    return np.bincount(np.concatenate(hashed or [folded]), minlength=LANGUAGE_SIZE)


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, over all rows, and their number."""
    texts = docs.select(F.col(quoted(text)).alias("text")).dropna()

    def count(batches):
        total, rows = np.zeros(LANGUAGE_SIZE, dtype=np.int64), 0
        for batch in batches:
            for t in views(batch.column(0)):
                total += gram_counts(t) > 0
                rows += 1
        if rows:
            at = np.arange(-1, LANGUAGE_SIZE)
            yield pa.RecordBatch.from_pydict({"feature": at, "n": np.append(rows, total)})

    ship_package(docs.sparkSession)
    sums = texts.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    out = np.zeros(LANGUAGE_SIZE + 1, dtype=np.int64)
    for feature, n in sums.where("n > 0").collect():
        out[feature + 1] = n
    return out[1:], int(out[0])


class Weighting:
    """Features of a text weighted by TF-IDF, at unit length."""

    def __init__(self, frequencies: np.ndarray, rows: int):
        self.idf = np.log((1 + rows) / (1 + frequencies)) + 0.1

    def __call__(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(counts)
        values = (1 + np.log(counts[at])) * self.idf[at]
        length = np.sqrt(values @ values)
        return at, values / (length or 1.0)


def fit_language(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = SAMPLE_ROWS,
    **options: float,
) -> tuple[LinearModel, Weighting]:
    """Fit on about ``rows`` documents, as many of each language where there
    are enough. Document frequencies are counted over every given row; rows
    without a text or language are left out."""
    known = docs.select(
        F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).alias("text"), F.col(quoted(lang)).alias("y")
    ).dropna(subset=["text", "y"])
    weigh = Weighting(*document_frequencies(known))

    def sparse(text: np.ndarray) -> np.ndarray:
        counts = gram_counts(text)
        at = np.flatnonzero(counts)
        return np.concatenate([at, counts[at]]).astype(np.int32)

    found = _collect(sampled(known, "id", "y", rows), ["id", "y"], sparse)
    examples = []
    for x in found["x"]:
        counts = np.zeros(LANGUAGE_SIZE, dtype=np.int64)
        counts[x[: len(x) // 2]] = x[len(x) // 2 :]
        examples.append(weigh(counts))
    return fit(examples, found["y"], LANGUAGE_SIZE, **{"alpha": 1.0, "l1": 0.05, "l2": 0.01, **options}), weigh


def _has_letter(text: np.ndarray) -> bool:
    if (_UPPER | _LOWER)[text].any():
        return True
    return bool((text > 127).any()) and any(c.isalpha() for c in text.tobytes().decode())


def predict_language(
    docs: DataFrame, model: LinearModel, weigh: Weighting, text: str = "text", keep: list[str] | None = None,
    into: str = "language",
) -> DataFrame:
    """The likeliest language of every text and its probability.

    One row per input row with a struct (``lang_pred``, ``score``). A text
    that is null or has no letter, or a model fitted on no rows, gives
    ``und`` with score 0. Of equally likely languages the first by name counts.
    """

    def make():
        table = model.dense()

        def predict(t: np.ndarray | None) -> tuple[str, float]:
            if t is None or not model.classes or not _has_letter(t):
                return "und", 0.0
            p = model.probabilities(table, *weigh(gram_counts(t)))
            best = int(p.argmax())
            return model.classes[best], float(p[best])

        return lambda texts: [predict(t) for t in texts]

    return annotate(
        docs, text, docs.columns if keep is None else keep, into, "lang_pred string, score double", make
    )
