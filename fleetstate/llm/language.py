"""Language identification by hierarchical discrimination.

A text's language family is predicted first; within the family, one-versus-one linear support
vector machines separate the closely related languages by majority vote. Both levels read hashed
counts of byte runs (two to four bytes, letters only) over the whole text.

The machines are fitted side by side, one task each, on a sample of about ``texts_per_language``
labelled texts for each label. Prediction covers every text in one pass without a shuffle.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, FloatType

from fleetstate.llm.batches import small_batches

FEATURES = 4096
UNKNOWN = "und"

#: Language families by ISO 639-1 code; a language without an entry is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "turkic": ("tr", "az", "kk", "uz"),
    "uralic": ("fi", "et", "hu"),
}

#: Lower-cases A-Z, keeps bytes of other alphabets, and turns other ASCII characters into spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalpha() else 32
                for c in range(256))
PREDICTION = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                        ("family", pa.string())])


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def profile(text: str) -> np.ndarray:
    """Hashed byte-run counts of a text, damped by the square root and scaled to length one."""
    words = text.lower().encode().translate(LETTERS).split()
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES, np.float32)
    run = codes
    for n in range(2, 5):
        if len(codes) < n:
            break
        run = run[:-1] * np.uint32(0x01000193) + codes[n - 1:]
        slots = (run * np.uint32(0x9E3779B1)) >> np.uint32(20)
        counts += np.bincount(slots, minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / (np.linalg.norm(counts) or 1.0)


@F.arrow_udf(ArrayType(FloatType()))
def profiles(texts: pa.Array) -> pa.Array:
    return pa.array([profile(x.as_py()) for x in texts], pa.list_(pa.float32()))


class Machines:
    """One-versus-one linear machines over a set of classes."""

    def __init__(self, classes: list[str], weights: np.ndarray, offsets: np.ndarray):
        self.classes, self.weights, self.offsets = classes, weights, offsets
        self.pairs = list(combinations(range(len(classes)), 2))

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        """The class with most votes (ties: larger summed margin) and its weakest win as a share."""
        if not self.pairs:
            return self.classes[0], 1.0
        margins = self.weights @ features + self.offsets
        votes = np.zeros(len(self.classes))
        total = np.zeros(len(self.classes))
        for (a, b), margin in zip(self.pairs, margins):
            votes[a if margin > 0 else b] += 1
            total[a] += margin
            total[b] -= margin
        best = max(range(len(self.classes)), key=lambda i: (votes[i], total[i]))
        own = [m if a == best else -m for (a, b), m in zip(self.pairs, margins) if best in (a, b)]
        return self.classes[best], float(1 / (1 + np.exp(-2 * min(own))))


def fit_machine(rows: np.ndarray, signs: np.ndarray, cost: float = 10.0,
                passes: int = 20) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last is the offset.

    Dual coordinate descent: each step sets one row's multiplier to its best value.
    """
    weights, offset, multipliers = np.zeros(rows.shape[1], np.float32), 0.0, np.zeros(len(rows))
    scale = np.einsum("ij,ij->i", rows, rows) + 1 + 0.5 / cost
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights @ rows[i] + offset) - 1 + multipliers[i] * 0.5 / cost
            new = max(multipliers[i] - slope / scale[i], 0.0)
            step = (new - multipliers[i]) * signs[i]
            weights += np.float32(step) * rows[i]
            offset += step
            multipliers[i] = new
    return np.append(weights, offset)


def _fit_group(rows: pa.Table) -> pa.Table:
    order = np.argsort(rows["text_hash"].to_numpy(), kind="stable")
    features = np.empty((len(order), FEATURES), np.float32)
    at = 0
    for part in rows["features"].chunks:  # filled in place: a group is the largest thing here
        features[at:at + len(part)] = part.flatten().to_numpy().reshape(len(part), FEATURES)
        at += len(part)
    weights = fit_machine(features[order], rows["sign"].to_numpy()[order])
    return pa.table({"machine": rows["machine"][:1], "weights": pa.array([weights.tolist()])})


def _machines(classes: list[str], name: str, fitted: dict[str, np.ndarray]) -> Machines:
    weights = np.array([fitted[f"{name}:{a}:{b}"] for a, b in combinations(classes, 2)])
    weights = weights.reshape(-1, FEATURES + 1)
    return Machines(classes, weights[:, :-1], weights[:, -1])


class LanguageModel:
    """Predicts a language from text alone."""

    def __init__(self, families: Machines | None, languages: dict[str, Machines]):
        self.families, self.languages = families, languages

    def predict(self, text: str | None) -> tuple[str, float, str | None]:
        if not text or self.families is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, None
        features = profile(text)
        family, first = self.families.decide(features)
        language, second = self.languages[family].decide(features)
        return language, min(first, second), family

    def column(self, text_column: str = "text") -> Column:
        """A struct column: ``lang_pred``, ``score`` (0 to 1) and ``family``."""
        @F.arrow_udf(from_arrow_type(PREDICTION))
        def language(texts: pa.Array) -> pa.Array:
            names = [f.name for f in PREDICTION]
            return pa.array([dict(zip(names, self.predict(x.as_py()))) for x in texts], PREDICTION)

        return language(F.col(text_column).cast("string"))


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "lang",
          texts_per_language: int = 300) -> LanguageModel:
    """Fit on about ``texts_per_language`` texts for each label.

    Texts are drawn by a hash of their content. Rows without a label or text teach nothing;
    without any labelled text every prediction is ``und``.
    """
    small_batches(labelled.sparkSession)
    known = labelled.select(F.col(text_column).cast("string").alias("text"),
                            F.col(label_column).cast("string").alias("lang")) \
        .filter("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(None, {})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, texts_per_language / n))))
    drawn = known.filter(
        F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * share[F.col("lang")])
    members: dict[str, list[str]] = {}
    for language in sorted(sizes):
        members.setdefault(family_of(language), []).append(language)
    groups = {"": sorted(members)} | members
    duties = [(language, f"{name}:{a}:{b}", sign) for name, classes in groups.items()
              for a, b in combinations(classes, 2) for one, sign in ((a, 1.0), (b, -1.0))
              for language in (members[one] if name == "" else [one])]
    fitted = {}
    if duties:
        duty = labelled.sparkSession.createDataFrame(duties, "lang string, machine string, sign double")
        rows = drawn.select("lang", F.xxhash64("text").alias("text_hash"),
                            profiles("text").alias("features")).join(F.broadcast(duty), "lang")
        machines = rows.groupBy("machine").applyInArrow(
            _fit_group, "machine string, weights array<double>")
        fitted = {row["machine"]: np.array(row["weights"]) for row in machines.collect()}
    return LanguageModel(
        _machines(groups[""], "", fitted),
        {name: _machines(languages, name, fitted) for name, languages in members.items()})
