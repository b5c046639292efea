"""Spelling variants, token files and moved middles against brute force and exact round trips."""

import hashlib
import os
import random
import re
import struct
from zlib import crc32

import pyarrow.ipc
import pytest

from weft.llm import middles, sequences, spellings
from weft.session import scratch_path

#: Invented texts with odd cases: markers, ends of texts next to each other, wide characters, no spaces, many spaces.
TEXTS = [
    None, "", "a", "ab cd", "one <S> two", "<P", ">", "漢字 \U0001F600 é\x00 mixed Text", "x" * 5000, " \t\n  lead", "tail  ", "a   b　 c",
    "Words, words and 'more' words; don't stop.\n\nNew line", "<|endoftext|> in a text", "未经许可不得转载" * 40, "The same again.", "The same again.",
] + [f"Text {i} has numbers {i * i} and ends here {'. ' * (i % 4)}" for i in range(60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, form string, n int")


def test_middles_move_and_come_back(docs):
    rows = middles.restore_middles(middles.fill_in_middle(docs)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        units = re.findall("(?s)[A-Za-z]+|[^A-Za-z]", text)
        h = [int(hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected and r.n == len(units) and r.restored == text
    assert {r.form for r in rows} == set(middles.FORMS)


def test_middles_of_texts_longer_than_a_slice(docs, monkeypatch):
    monkeypatch.setattr(middles, "SLICE", 7)
    import numpy as np

    data = np.frombuffer("".join(t or "" for t in TEXTS).encode(), np.uint8)
    offsets = np.cumsum([0, *(len((t or "").encode()) for t in TEXTS)])
    draws = np.random.default_rng(3).integers(0, 2**32, (4, len(TEXTS)))
    out = middles.move_middles(data, offsets, draws, 10, 50)
    back, places = middles.restore_texts(out["data"], out["offsets"], out["form"])
    assert back.tobytes() == data.tobytes() and (places == offsets).all()


def test_token_files_give_the_ids_back(spark, docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in TEXTS]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = sequences.write_sequences(docs, file, scratch_path(spark, "t-sequences"), length=16, rows=3)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert files.count() > 1
    start = 0
    for r in sorted(sequences.read_token_documents(files).collect()):
        own = ids[r.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own), crc32(struct.pack(f"<{len(own)}I", *own)))
        start += len(own)
    assert start == sum(map(len, ids))
    flat = []
    for r in files.orderBy("place").collect():
        reader = sequences.open_sequences(r.file)
        held = sum(reader.get_batch(k).num_rows for k in range(reader.num_record_batches))
        assert held == -(-r.n_tokens // 16) and r["first"] == len(flat)
        for k in reversed(range(held)):
            tokens, mask = sequences.sequence(reader, k)
            assert len(tokens) == len(mask) == 16 and not tokens.flags.owndata and mask.true_count == min(16, r.n_tokens - 16 * k)
        flat += [x for k in range(held) for x, m in zip(*sequences.sequence(reader, k)) if m.as_py()]
    assert flat == sum(ids, [])


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("most", [20, 50_000])
def test_spelling_variants(spark, monkeypatch, most):
    # Few letters give many near words; a small dictionary gives short grams, a large one long grams.
    monkeypatch.setattr(spellings.frequent_grams, "__defaults__", (most,))
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.choice((7, 8, 9)))) for _ in range(400)} | {"government", "goverment", "govermen", "running", "runing"}
    times = {w: draw.choice((1, 2, 3, 30, 400)) for w in words} | {"government": 500, "goverment": 40, "govermen": 3}
    rows = spark.createDataFrame([(w, "x") for w, n in times.items() for _ in range(n)] + [(None, "x"), ("short", "x"), ("short", "x")], "word string, n string")
    known = {w: n for w, n in times.items() if n > 1 and len(w) > 6}
    others = {w: [v for v in known if near(w, v)] for w in known}
    best = {w: min(vs, key=lambda v: (-known[v], v)) for w, vs in others.items() if vs}
    form = {w: v for w, v in best.items() if known[v] >= 10 * known[w]}
    got = {r.word: r for r in spellings.spelling_variants(rows).collect()}
    assert set(got) == set(known)
    for w, r in got.items():
        root = w
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form.get(w), root, known[w], len(others[w]), known.get(form.get(w)))
    assert got["govermen"].root == "government"


def test_letter_runs(docs):
    runs = {(r.doc_id, r.word) for r in spellings.letter_runs(docs, least_chars=7).collect()}
    assert runs == {(i, "".join(c.lower() if c.isascii() else c for c in w)) for i, t in enumerate(TEXTS) for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or "")}


def test_empty_tables_and_missing_ids(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    both = lambda d: sequences.read_token_documents(sequences.write_sequences(d, file, scratch_path(spark, "t-sequences")))
    none, odd = docs.where("false"), docs.where("doc_id < 3").selectExpr("cast(null as long) doc_id", "text").union(docs.where("doc_id < 3").select("doc_id", "text"))
    assert [f(none).count() for f in (both, middles.fill_in_middle, lambda d: spellings.spelling_variants(spellings.letter_runs(d)))] == [0, 0, 0]
    assert both(odd.union(odd)).count() == middles.restore_middles(middles.fill_in_middle(odd.union(odd))).count() == 12
