"""Spans of a text with very many numbers, against Python's own search; all numbers are made up for the test."""

import random
import re

from tidemark.llm import pii


def test_many_spans_in_one_text(spark):
    draw = random.Random(5)
    makers = [
        lambda: ".".join(str(draw.randrange(300)) for _ in range(4)), lambda: f"+49 {draw.randrange(100, 999)} {draw.randrange(10**6, 10**8)}",
        lambda: f"0{draw.randrange(10**8, 10**9)}", lambda: f"a{draw.randrange(99)}@x.org", lambda: "wort é 😀", lambda: f"{draw.randrange(99)}-{draw.randrange(9999)}",
    ]
    texts = [" ".join(draw.choice(makers)() for _ in range(n)) for n in (0, 1, 3, 40, 129, 1500)]
    rows = pii.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "doc_id", "text").collect()
    for row in rows:
        text = texts[row.doc_id]
        ips = [m.span() for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [(b.start, b.end) for b in row.base if b.kind == "ip"] == ips
        assert all(text[b.start : b.end] == b.value for b in [*row.base, *(p.span for p in row.proposed)])
        wide = [m.span() for kind, pattern in pii.PROPOSALS.items() for m in re.finditer(pattern, text)]
        assert sorted((p.span.start, p.span.end) for p in row.proposed) == sorted(wide)
        for p in row.proposed:
            over = {b.kind for b in row.base if b.start < p.span.end and p.span.start < b.end}
            assert (p.known, p.phone) == (bool(over), "phone" in over)
