"""Language identification: the family first, then the closely related languages within it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.llm.linear import fit_linear, sigmoid

#: Families of closely related written languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ca", "gl", "ro", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"),
    "turkic": ("tr", "az", "kk", "ky", "uz", "tk", "tt"),
    "finnic": ("fi", "et"),
    "malayic": ("id", "ms"),
}
UNKNOWN = "und"
DIMENSIONS = 2048
BYTES_AT_ONCE = 1 << 20
LETTER = re.compile(r"[^\W\d_]")
#: ASCII capitals to small letters, all other ASCII but letters to blanks.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def family_of(language: str) -> str:
    """The family of a language code; a language of no listed family is one by itself."""
    return next((f for f, members in FAMILIES.items() if language in members), language)


def ngram_row(text: str | None) -> np.ndarray:
    """Hashed counts of the text's letter trigrams as a row of length 1; zeros without letters."""
    row = np.zeros(DIMENSIONS)
    if text and LETTER.search(text):
        folded = (" " + text.lower() + " ").encode("utf-8", "replace").translate(FOLD)
        for at in range(0, len(folded), BYTES_AT_ONCE):
            codes = np.frombuffer(folded, dtype=np.uint8, offset=at,
                                  count=min(BYTES_AT_ONCE + 2, len(folded) - at)).astype(np.uint32)
            grams = codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]
            row += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=DIMENSIONS)
        row[int((32 * 993 * 2654435761 % 2**32) >> 21)] = 0  # runs of blanks
        row = np.sqrt(row)
        row /= np.linalg.norm(row) or 1
    return row


@dataclass
class LanguageModel:
    """Families with a linear model each; machines for each pair of languages of a family."""

    languages: dict[str, list[str]]
    families: np.ndarray
    family_bias: np.ndarray
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]]

    def predict(self, text: str | None) -> tuple[str, float]:
        row = ngram_row(text)
        if not self.languages or not row.any():
            return (next(iter(self.languages.values()))[0] if self.languages and text and LETTER.search(text)
                    else UNKNOWN), 0.0
        margins = self.families @ row + self.family_bias
        best = int(np.argmax(margins))
        score = float(sigmoid(2 * margins[best])) if len(margins) > 1 else 1.0
        members = list(self.languages.values())[best]
        votes = dict.fromkeys(members, 0.0)
        for a, b in combinations(members, 2):
            w, bias = self.pairs[a, b]
            sure = float(sigmoid(2 * (w @ row + bias)))
            votes[a] += (sure > 0.5) + sure / 1000
            votes[b] += (sure <= 0.5) + (1 - sure) / 1000
        top = max(members, key=votes.get)
        for (a, b), (w, bias) in self.pairs.items():
            if top in (a, b):
                sure = float(sigmoid(2 * (w @ row + bias)))
                score = min(score, sure if top == a else 1 - sure)
        return top, score


def train_language_model(labelled: DataFrame, sample: int = 2000) -> LanguageModel:
    """Fit the model on a sample of about `sample` labelled rows (text, lang), even over languages.

    Different texts are drawn by their hash, each once however often it occurs, so the
    sample depends neither on copies nor on the order; the texts of a language with few are all taken.  Rows with a
    null lang or without letters teach nothing.
    """
    known = labelled.where("lang IS NOT NULL").select("text", "lang")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
    if not counts:
        return LanguageModel({}, np.zeros((0, DIMENSIONS)), np.zeros(0), {})
    share = {lang: sample / len(counts) / max(n, 1) for lang, n in counts.items()}
    limit = F.lit(0.0)
    for lang, part in share.items():
        limit = F.when(F.col("lang") == lang, F.lit(part)).otherwise(limit)

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([ngram_row(t).astype(np.float32).tobytes() for t in texts.to_pylist()], pa.binary())

    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limit * 1_000_000).dropDuplicates(["lang", "text"])
    rows = drawn.select("lang", features("text").alias("row")).collect()
    x = np.array([np.frombuffer(r["row"], dtype=np.float32) for r in rows]).reshape(-1, DIMENSIONS)
    langs = np.array([r["lang"] for r in rows], dtype=object)
    x, langs = x[x.any(axis=1)], langs[x.any(axis=1)]
    by_family: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        by_family.setdefault(family_of(lang), []).append(lang)
    family = np.array([family_of(lang) for lang in langs], dtype=object)
    fitted = [fit_linear(x, family == f, "hinge") if len(by_family) > 1 else (np.zeros(DIMENSIONS), 0.0)
              for f in by_family]
    pairs = {}
    for members in by_family.values():
        for a, b in combinations(members, 2):
            own = (langs == a) | (langs == b)
            pairs[a, b] = fit_linear(x[own], langs[own] == a, "hinge")
    return LanguageModel(by_family, np.array([w for w, _ in fitted]), np.array([b for _, b in fitted]), pairs)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with lang_pred and score (0 to 1); `und` and 0 for a text without letters.

    Reads the whole text and nothing else; columns named lang_pred or score are replaced.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(F.struct("*").alias("doc"), predict("text").alias("found")).select(
        *kept, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
