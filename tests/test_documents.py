"""Document state and search against straightforward Python versions over the same rows."""

import re
import unicodedata

import pandas as pd
import pytest

from weft.plans import profiles


def simulate_state(ops: pd.DataFrame) -> dict:
    """Apply the operations one by one, in (ts, op_id) order."""
    docs = {}
    for r in ops.sort_values(["ts", "op_id"]).itertuples():
        if r.op == "index":
            docs[r.doc_id] = {f: getattr(r, f) for f in profiles.DOC_FIELDS} | {"updated_at": r.ts}
        elif r.op == "delete":
            docs.pop(r.doc_id, None)
        elif r.op == "update" and r.doc_id in docs:
            for f in profiles.DOC_FIELDS:
                v = getattr(r, f)
                if v is not None and not (isinstance(v, float) and pd.isna(v)):
                    docs[r.doc_id][f] = v
            docs[r.doc_id]["updated_at"] = r.ts
    return docs


def is_han(ch):
    return "CJK" in unicodedata.name(ch, "") or 0x3400 <= ord(ch) <= 0x9FFF or 0x20000 <= ord(ch) <= 0x323AF


def analyze(text):
    low = text.lower()
    words = re.findall(r"[^\W_]+", "".join(" " if is_han(c) else c for c in low))
    words = [w for w in words if all(c.isalpha() or unicodedata.category(c) == "Nd" for c in w)]
    out = list(words)
    han_runs, cur = [], ""
    for c in low:
        if is_han(c):
            cur += c
        elif cur:
            han_runs.append(cur)
            cur = ""
    if cur:
        han_runs.append(cur)
    for run in han_runs:
        out += list(run) + [run[i:i + 2] for i in range(len(run) - 1)]
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    ops = pd.read_parquet(f"{base}/profile_docs.parquet").astype(object).where(lambda d: d.notna(), None)
    return base, simulate_state(ops)


def test_state_equals_sequential_application(spark, case):
    base, docs = case
    got = {r.doc_id: r.asDict() for r in profiles.current_documents(spark, base).collect()}
    assert set(got) == set(docs)
    for k, d in docs.items():
        for f in profiles.DOC_FIELDS:
            assert got[k][f] == d[f], (k, f)
        assert pd.Timestamp(got[k]["updated_at"]).tz_localize(None) == pd.Timestamp(d["updated_at"]).tz_localize(None)


def test_postings_and_searches(spark, case):
    base, docs = case
    expected = {}
    for k, d in docs.items():
        for f in profiles.TEXT_FIELDS:
            if d[f] is not None:
                for t in analyze(d[f]):
                    expected[(f, t, k)] = expected.get((f, t, k), 0) + 1
    got = {(r.field, r.term, r.doc_id): r.tf for r in profiles.doc_postings(spark, base).collect()}
    assert got == expected
    say_terms = {}
    for (f, t, k) in expected:
        if f == "say":
            say_terms.setdefault(k, set()).add(t)
    assert {r.doc_id for r in profiles.doc_term_search(spark, base).collect()} == {
        k for k, ts in say_terms.items() if "error" in ts}
    rx = re.compile(r"d.l.*e\Z", re.S)
    assert {r.doc_id for r in profiles.doc_wildcard_search(spark, base).collect()} == {
        k for k, ts in say_terms.items() if any(rx.match(t) for t in ts)}

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    best = {k: min(lev(t, "eror") for t in ts) for k, ts in say_terms.items()}
    assert {r.doc_id: r.best for r in profiles.doc_fuzzy_search(spark, base).collect()} == {
        k: v for k, v in best.items() if v <= 2}


def test_highlight(spark, case):
    base, docs = case
    want = {}
    for k, d in docs.items():
        say = d["say"]
        if say is None:
            continue
        hits = 0
        out = []
        for m in re.finditer(r"[^\W_]+|[\W_]+", say):
            tok = m.group(0)
            if tok[0].isalnum() and tok.lower() == "data":
                hits += 1
                out.append("<em>" + tok + "</em>")
            else:
                out.append(tok)
        if hits:
            want[k] = ("".join(out), hits)
    got = {r.doc_id: (r.highlighted, r.hits) for r in profiles.doc_highlight(spark, base).collect()}
    assert got == want
