"""URL verdicts: rules first, then logistic regression on character n-grams of host and path."""

from __future__ import annotations

import csv
import zlib
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestar.llm.linear import fit_linear, sigmoid

DIMENSIONS = 4096
SIZES = (3, 4, 5)
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str = "url") -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit(""))
    return F.translate(host, CAPITALS, CAPITALS.lower())


def path_of(url: str = "url") -> Column:
    """What follows the host up to ? or #; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def ngram_row(host: str, path: str) -> np.ndarray:
    """Hashed character n-grams, those of host and path apart, as a row of length 1."""
    row = np.zeros(DIMENSIONS, dtype=np.float32)
    for mark, part in (("h", f"^{host}$"), ("p", f"{path}$")):
        data = part.encode()
        for size in SIZES:
            for i in range(len(data) - size + 1):
                row[zlib.crc32(mark.encode() + data[i:i + size]) % DIMENSIONS] = 1
    return row / (np.linalg.norm(row) or 1)


@dataclass
class UrlModel:
    weights: np.ndarray
    bias: float

    def blocks(self, host: str, path: str) -> float:
        """How likely a page of this host and path is to be blocked, 0 to 1."""
        return float(sigmoid(self.weights @ ngram_row(host, path) + self.bias))


def labelled_urls() -> list[tuple[str, str, bool]]:
    """(host, path, blocked) of the small labelled table that comes with the package."""
    with (files("scorestar.llm") / "url_labels.csv").open() as table:
        rows = list(csv.DictReader(table))
    split = [(r["url"].partition("://")[2].partition("/"), r["label"] == "block") for r in rows]
    return [(host, f"/{path}", blocked) for (host, _, path), blocked in split]


def train_url_model(labelled: list[tuple[str, str, bool]]) -> UrlModel:
    """Fit on (host, path, blocked) rows, of which there are few."""
    rows = np.array([ngram_row(h, p) for h, p, _ in labelled])
    return UrlModel(*fit_linear(rows, np.array([b for *_, b in labelled]), "logistic", l2=1e-3, steps=500))


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule (`host/path`) that fits: same host or a subdomain, and the path's beginning."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel, threshold: float = 0.5) -> DataFrame:
    """The pages with host, path, rule, verdict and blocked (the model's probability).

    verdict is `allow` or `block`: the longest fitting rule's, else `block`
    from the threshold on.  A null url, or one without ://, has an empty host
    and path and is judged like any other.  Columns of these names are replaced.
    """
    @F.arrow_udf("double")
    def blocks(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([model.blocks(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())], pa.float64())

    added = {"host", "path", "rule", "verdict", "blocked"}
    judged = pages.select(*[c for c in pages.columns if c not in added],
                          host_of().alias("host"), path_of().alias("path"))
    judged = judged.withColumns({"rule": matching_rule(rules, F.col("host"), F.col("path")),
                                 "blocked": blocks("host", "path")})
    verdict = F.when(F.col("blocked") >= threshold, "block").otherwise("allow")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    return judged.withColumn("verdict", verdict)
