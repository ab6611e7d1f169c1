"""Secret scanning against a plain Python scan, and the ownership rule. All credentials here are made up for the test."""

import hashlib
import re

from apura.llm import secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")

# Made-up credentials.
KEY, DIGEST, OPAQUE = "AKIA" + "Q7" * 9, "0a1b2c3d" * 5, "Zx9" * 10
TEXTS = [
    None,
    "",
    "plain words only",
    f"é password=abc password = 'hunter22' {KEY} end",
    f"password:token:abcdef API_KEY:\"{DIGEST}\" {DIGEST}{DIGEST}",
    f"𝄞 {KEY}x AKIAAKIA{'B' * 15} token=12345",
    f"secret: {'a' * 30} {OPAQUE}",
    ("word " * 5000 + f"passwd={DIGEST} ") * 3,
    f"{KEY}{KEY}",
]


def plain_spans(text):
    found = []
    for place, (kind, pattern, group, shortest) in enumerate((("assign", ASSIGN, 1, 6), ("access", ACCESS, 0, 20), ("hex", HEX, 0, 24))):
        found += [(m.start(), place, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= shortest]
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(found)]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, spans string")


def test_pattern_spans_equal_a_plain_scan(spark):
    rows = [(i, t, f"s{i}", "clash") for i, t in enumerate(TEXTS)]
    got = {r.doc_id: r for r in secrets.report_secrets(table(spark, [*rows, rows[3], (None, TEXTS[3], None, None)])).collect()}
    for i, text in enumerate(TEXTS):
        want = plain_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (i, got[i].spans, want)
        assert set(want) <= set(filter(None, got[i].spans.split(",")))
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex"))
    assert "opaque" in got[6].spans


def test_values_of_many_owners_are_examples_and_weak_ones_are_dropped(spark):
    rows = [(i, f"key {KEY} and {OPAQUE}", f"s{i}", "") for i in range(4)] + [(9, f"token={DIGEST[::-1]}", "s9", "")]
    got = {r.doc_id: r for r in secrets.report_secrets(table(spark, rows)).collect()}
    assert (got[0].n_shared, got[0].n_live) == (1, 0) and "opaque" not in got[0].spans
    assert got[9].n_live == 2 and got[9].n_shared == 0


def test_masking_keeps_rows_columns_and_other_text(spark):
    rows = [(i, t, "s", str(i)) for i, t in enumerate(TEXTS)]
    got = {r.doc_id: r for r in secrets.mask_secrets(table(spark, rows)).collect()}
    assert [got[i].text for i in range(3)] == TEXTS[:3] and got[4].spans == "4"
    assert got[3].text == "é password=abc [credential]' [credential] end"
    assert secrets.report_secrets(table(spark, [])).count() == 0
