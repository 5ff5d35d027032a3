"""Personal data in texts: exact patterns, and further spans by weak supervision.

Everything that touches the texts is a DataFrame expression.  The driver sees
one row per combination of votes, of which there are few whatever the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestar.session import checkpoint_root

#: Patterns of the exact kinds, in their order.  Possessive repeats and the looks behind find the
#: same matches as plain ones, in linear time and without deep recursion on long runs.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Patterns of the kinds that votes decide, wider than what they look for.
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{16,}+",
    "account": r"(?<![0-9+.-])[0-9]{2,}+(?:[ -][0-9]{2,}+){0,6}+(?![.]?[0-9])",
    "contact": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,40}+ ?[(\[]at[)\]] ?[a-z0-9-]{2,40}+(?: ?[(\[]dot[)\]] ?[a-z]{2,10}+)++",
}
#: The labelers' rules by kind: the shape of the span, how known values begin, words just before it.
SHAPES = {"secret": r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|[A-Za-z]+_[A-Za-z0-9]{16,})$",
          "account": r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}[ -][0-9]{3}[ -][0-9]{4}|(?:[0-9][ -]?){14,19})$",
          "contact": r"(?i)[(\[]dot[)\]] ?[a-z]{2,4}$"}
GAZETTEER = {"secret": r"^(?:AKIA|ASIA|ghp_|gho_|sk_|pk_|xoxb|xoxp|AIza|eyJ)",
             "account": r"^(?:4[0-9]|5[1-5]|3[47]|6011|65)(?:[ -]?[0-9]){12,17}$",
             "contact": r"(?i)(?:com|org|net|edu|gov|info|de|fr|es|uk)$"}
CONTEXT = {"secret": r"(?:token|secret|password|passwd|pwd|api.?key|auth|bearer|credential)[^a-z0-9]{0,6}$",
           "account": r"(?:card|account|iban|ssn|social security|phone|tel|mobile|fax|call)[^a-z0-9]{0,6}$",
           "contact": r"(?:mail|contact|write to|reach)[^a-z0-9]{0,6}$"}
VOTERS = ("shape", "listed", "context")
BEFORE = 32


def find_all(text: Column, pattern: str) -> Column:
    """An array of (start, end, value, before) for the matches of a pattern, in code points.

    The pieces between the matches give the places; `before` is the end of the piece before a match.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    kind = "array<struct<start:int,end:int,value:string,before:string>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        one = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"),
                       F.right(piece["gap"], F.lit(BEFORE)).alias("before"))
        more = F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))
        return F.when(piece["value"].isNull(), state).otherwise(more)

    return F.aggregate(pieces, begin, add, lambda state: state["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(value).between(14, 37) & F.length(_digits(value)).between(14, 19) \
            & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _exact(text: Column, kind: str) -> Column:
    found = F.filter(find_all(text, EXACT[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(found, lambda m: F.struct(m["start"], F.lit(list(EXACT).index(kind)).alias("rank"),
                                                 m["end"], F.lit(kind).alias("kind")))


def _voted(text: Column, kind: str) -> Column:
    """Candidates of a kind, each with its labelers' votes."""
    def votes(m: Column) -> Column:
        return F.struct(m["start"], F.lit(len(EXACT) + list(CANDIDATES).index(kind)).alias("rank"), m["end"],
                        F.lit(kind).alias("kind"),
                        m["value"].rlike(SHAPES[kind]).cast("int").alias("shape"),
                        m["value"].rlike(GAZETTEER[kind]).cast("int").alias("listed"),
                        F.lower(m["before"]).rlike(CONTEXT[kind]).cast("int").alias("context"),
                        F.least(F.floor(F.length(m["value"]) / 8), F.lit(5)).cast("int").alias("size"))
    return F.transform(find_all(text, CANDIDATES[kind]), votes)


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each vote pattern is personal data, with labeler reliabilities by expectation-maximisation.

    It starts from the share of positive votes; labelers count as independent given the truth.
    """
    truth = np.clip(votes.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        yes, no = counts * truth, counts * (1 - truth)
        prior = (yes.sum() + 1) / (counts.sum() + 2)
        hit = (yes @ votes + 2) / (yes.sum() + 3)
        false = (no @ votes + 0.1) / (no.sum() + 3)
        ratio = np.log(prior / (1 - prior)) + votes @ np.log(hit / false) + (1 - votes) @ np.log((1 - hit) / (1 - false))
        truth = 1 / (1 + np.exp(-np.clip(ratio, -30, 30)))
    return truth


def span_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic weights (bias last) of span features, fitted to the posteriors by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w, share = np.zeros(x.shape[1]), counts / max(1, counts.sum())
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (truth - p)) - 1e-3 * w
        w += np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), slope)
    return w


def _span_weights(candidates: DataFrame) -> dict[str, np.ndarray]:
    """The classifier's weights of each kind: the votes, the size of the span, the bias."""
    names = [*VOTERS, "size"]
    seen = candidates.groupBy("kind", *names).agg(F.count(F.lit(1)).alias("n")).collect()
    weights = {}
    for kind in CANDIDATES:
        rows = sorted((*(r[n] for n in names), r["n"]) for r in seen if r["kind"] == kind)
        if rows:
            table = np.array(rows, dtype=float)
            truth = posteriors(table[:, :len(VOTERS)], table[:, -1])
            table[:, len(VOTERS)] /= 5
            weights[kind] = span_classifier(table[:, :-1], truth, table[:, -1])
    return weights


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """doc_id with `exact` and `spans`: arrays of (start, rank, end, kind), sorted.

    exact holds every valid match of the exact kinds: email, ip, card, phone.
    spans adds candidates of further kinds that the trained classifier finds
    likely and that overlap no exact span.  start counts code points, end is
    exclusive.  A null text has no spans; repeated rows give repeated results.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", *[_exact(text, k).alias(k) for k in EXACT],
                        *[_voted(text, k).alias(k) for k in CANDIDATES])
    found = found.select("doc_id", F.array_sort(F.concat(*EXACT)).alias("exact"),
                         F.concat(*CANDIDATES).alias("voted")).checkpoint()
    weights = _span_weights(found.select(F.explode("voted").alias("span")).select("span.*"))

    def likely(span: Column) -> Column:
        score = F.lit(-1.0)
        for kind, w in weights.items():
            own = sum((span[n] * F.lit(float(x)) for n, x in zip(VOTERS, w)), F.lit(float(w[-1]))) \
                + span["size"] / 5 * F.lit(float(w[-2]))
            score = F.when(span["kind"] == kind, own).otherwise(score)
        return score >= float(np.log(least / (1 - least)))

    def apart(span: Column) -> Column:
        return ~F.exists("exact", lambda e: (e["start"] < span["end"]) & (span["start"] < e["end"]))

    added = F.transform(F.filter("voted", lambda s: likely(s) & apart(s)),
                        lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    return found.select("doc_id", "exact", F.array_sort(F.concat("exact", added)).alias("spans"))


def spans_text(spans: str) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
