"""Secret scans against Python's own matches, on odd and very long texts. All credentials are made up."""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256

from cartwheel.llm import secrets

BASE = [("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]


def expected(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, rule, group, least) in enumerate(BASE)
             for m in rule.finditer(text or "") if len(m[group]) >= least]
    return [s for _, _, s in sorted(found)]


def masked(text, spans):
    out, at = "", 0
    for start, end in sorted(tuple(map(int, s.split(":")[1:])) for s in spans):
        out, at = out + (text[at:start] + "[secret]" if start >= at else ""), max(at, end)
    return out + text[at:]


def test_spans_and_masks_equal_python(spark, scratch):
    rng = random.Random(7)
    parts = ["password = ", "API_KEY:'", "token=", "AKIA", "0123456789abcdef" * 2, "ABCDEFGHIJ0123456789", "é😀", " ", "\n", "=", '"', "secret", "x/y+z-a_b.c="]
    rows = [(i, "".join(rng.choices(parts, k=rng.choice([2, 12, 900])))) for i in range(300)] + [(900, None), (901, ""), (902, "plain")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, findings string")
    report = {r.doc_id: r for r in secrets.secret_report(secrets.scan_secrets(docs, f"{scratch}/a", secrets.BASE_RULES)).collect()}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, f"{scratch}/a", secrets.BASE_RULES).collect()}
    for i, text in rows:
        want = expected(text)
        got = report[i]
        assert got.spans == ",".join(want) and got.base_sha256 == sha256(got.spans.encode()).hexdigest()
        assert [got.n_assign, got.n_access, got.n_hex] == [sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")]
        assert clean[i] == (text and masked(text, want))


def test_time_grows_with_the_number_of_secrets(spark, scratch):
    def seconds(lines):
        text = "\n".join(sha256(str(i).encode()).hexdigest()[:32] + "  é file" for i in range(lines))
        docs, start = spark.createDataFrame([(1, text)], "doc_id long, text string"), time.time()
        (row,) = secrets.redact_secrets(docs, f"{scratch}/{lines}").collect()
        assert row.text == "\n".join(["[secret]  é file"] * lines)
        return time.time() - start
    seconds(1000)
    few, many = seconds(5000), seconds(50_000)
    assert many < 15 * max(few, 1)
