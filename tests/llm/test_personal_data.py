"""Exact kinds against plain regular expressions on made-up texts; invented personal data."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from scorestar.llm.personal_data import find_personal_data, spans_text

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or kind == "phone" \
                    and not 10 <= len(digits) <= 15 or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(out))


# All names, numbers and credentials below are made up.
TEXTS = [
    None, "", "nothing here", "é😀 write ann.b+c@mail.example.com now", "a@b.com.@c.de_x@y.org", "x@y", "@@a@b.c.",
    "1.2.3.4.5.6.7.8 and 300.1.1.1, 010.0.0.255", "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "7 " * 30,
    "+1 (743) 555-3824, +12, +1 234 567 8901 ", "+49 30 1234567. 4992739871600000006", "9" * 6000, "1 " * 6000,
    "a" * 20000, "a.b" * 7000 + "@x.y", "8.8.8.8+1 555 123 4567", "0000.0.0.0", "99999999999.1.1.1",
    'token = "cf1d64a9a4cd9723e1f4eafc27395915e686"', 'token = "ab8ca1b325bc4f85aa6a79e73fc4cbfc2098"',
]


def test_exact_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = find_personal_data(docs).select("doc_id", spans_text("exact").alias("exact"), spans_text("spans").alias("all"),
                                           F.sha2(spans_text("exact"), 256).alias("sha")).collect()
    got = {r.doc_id: r for r in rows}
    for i, text in enumerate(TEXTS):
        assert got[i]["exact"] == plain(text), text and text[:60]
        assert set(filter(None, got[i]["exact"].split(","))) <= set(got[i]["all"].split(","))
        assert got[i].sha == hashlib.sha256(plain(text).encode()).hexdigest()
    assert got[len(TEXTS) - 1]["all"].startswith("secret:9:")
    assert got[2]["all"] == "" and find_personal_data(docs.limit(0)).count() == 0
