"""The text operators against plain versions, on odd rows made up for the tests and on stored documents."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickertape.llm import  hashing, jobs, near_duplicates, pii, secret_scan, urls
from tickertape.llm.tables import stored

SCHEMA = "doc_id long, text string, source string"


def test_labelers_are_weighed_by_agreement():
    belief = pii.expectation_maximisation({(1, 1, 1): 500, (1, 1, 0): 300, (0, -1, -1): 400, (0, 1, 1): 40, (0, -1, 0): 200})
    assert belief[1, 1, 1] > 0.9 and belief[0, -1, -1] < 0.1 and belief[0, 1, 1] > belief[0, -1, 0]
    assert pii.expectation_maximisation({}) == {}


def _letter(rng):
    """A made-up sentence with something that looks like personal data, what it is, and whether it is."""
    n = lambda k: "".join(rng.choices("0123456789", k=k))
    hexes = ":".join("".join(rng.choices("0123456789abcdef", k=4)) for _ in range(7))
    area, name = f"{rng.randint(2, 9)}{n(2)}", rng.choice(["ann", "bo.lee", "c_d", "eve7"])
    card = rng.choice("45") + rng.choice("12345") + n(12)
    return rng.choice([
        (rng.choice(["please write to ", "my email is ", "so "]), f"{name} [at] mail{n(1)} [dot] {rng.choice(['org', 'com', 'de'])}", True),
        (rng.choice(["call me at ", "my phone is ", "mobile: "]), f"{area}-{n(3)}-{n(4)}", True),
        (rng.choice(["call ", "tel. "]), f"({area}) {n(3)}-{n(4)}", True),
        (rng.choice(["login from ", "client ", "it was "]), f"2{n(3)}:{hexes}", True),
        (rng.choice(["my visa card ", "charged to card "]), card, True),
        (rng.choice(["order no. ", "part ", "serial "]), f"{rng.randint(0, 1)}{n(2)}-{n(4)}-{n(3)}", False),
        (rng.choice(["tracking number ", "batch ", "item "]), rng.choice("0789") + n(13), False),
        (rng.choice(["hash ", "key "]), f"0{n(3)}:" + ":".join(n(4) for _ in range(7)), False),
        (rng.choice(["look ", "meet "]), f"{name} [at] x.{rng.choice(['noon', 'dawn'])}", False),
    ])


def test_added_personal_data(spark):
    """Trained without labels on one half of made-up sentences, checked with labels on the other."""
    rng = random.Random(5)
    letters = [_letter(rng) for _ in range(4000)]
    strict = ["mail a.b@mail.org now", "call +1 (234) 555-0199 today", "login from 10.1.2.3 again", "my visa card 4111 1111 1111 1111 is"]
    docs = spark.createDataFrame([(i, f"Well, {a}{b} it says.", "s") for i, (a, b, _) in enumerate(letters)] + [(-1 - i, strict[i % 4], "s") for i in range(400)], SCHEMA)
    model = pii.train(docs.where("doc_id % 2 = 0 or doc_id < 0"))
    found = {r["doc_id"]: [s["value"] for s in r["pii"]] for r in pii.find(docs.where("doc_id % 2 = 1 and doc_id >= 0"), model).collect()}
    hits = [(found[i] == [b], bool(found[i]), personal, b) for i, (_, b, personal) in enumerate(letters) if i % 2]
    assert sum(h for h, _, p, _ in hits if p) >= 0.9 * sum(p for _, _, p, _ in hits)
    assert sum(p for _, any_, p, _ in hits if any_) >= 0.95 * sum(any_ for _, any_, _, _ in hits)
    assert {k for k in pii.KINDS if any(f"{k}:" in f for f in model)} == set(pii.KINDS)


def test_redaction(spark):
    df = spark.createDataFrame([("ü call +1 (234) 555-0199 or a@b.example now",), ("nothing",), (None,)], "text string")
    got = pii.find(df, model={}).select(pii.redacted(F.col("text"), F.col("pii"))).collect()
    assert [r[0] for r in got] == ["ü call <PHONE> or <EMAIL> now", "nothing", None]


def test_random_strings_are_told_from_identifiers(spark):
    """Strings are made up here: random characters, and words joined to identifiers. Half train, half test."""
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = "get user account price total index count parse file name value table order state update market report source".split()
    sample = [("".join(rng.choices(letters, k=24)), True) for _ in range(600)] + [("_".join(rng.choices(words, k=4)), False) for _ in range(600)]
    rng.shuffle(sample)
    ratios = secret_scan.train(spark.createDataFrame(sample[:600], "value string, random boolean"))
    held = spark.createDataFrame(sample[600:], "value string, random boolean")
    right = held.where((secret_scan.likelihood_ratio(F.col("value"), ratios) >= 0) == F.col("random")).count()
    assert right >= 0.98 * held.count()


def test_random_keys_without_digits(spark):
    """Keys and identifiers are made up here."""
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    words = "get user account price total index count parse file name value table order state update market report source".split()
    rows = [(i, f"token={''.join(rng.choices(letters + '0123456789', k=24))} {'_'.join(rng.choices(words, k=4))} {'_'.join(rng.choices(words, k=2))}", "s") for i in range(400)]
    rows += [(1000 + i, "".join(rng.choices(letters, k=24)), "s") for i in range(20)]
    found = {r["doc_id"]: r["n"] for r in secret_scan.find(spark.createDataFrame(rows, SCHEMA)).select("doc_id", (F.size("secrets") - F.size("base")).alias("n")).collect()}
    assert sum(found[1000 + i] for i in range(20)) >= 19 and sum(found[i] for i in range(400)) <= 8


def test_url_rules(spark, sf0001):
    """Hosts and paths made up for the test, and the stored pages."""
    given = [None, "", "no scheme", "http://", "HTTP://Sub.Example.ORG/es/x?q#f", "https://example.org/en/12", "x://org", "a://b.com/de/", "a://com/fr/1", "a://xcom/fr/1", "http://a.org?x=/de/", "s://é.org/ü#://"]
    stored = [r[0] for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("url").collect()]

    def expected(url):
        if url is None or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    pages = spark.createDataFrame([(u, "clash") for u in given + stored], "url string, rule string")
    got = urls.judge(pages, spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string"))
    assert sorted(map(str, got.select("host", "path", "rule", "verdict").collect())) == sorted(
        f"Row(host={e[0]!r}, path={e[1]!r}, rule={e[2]!r}, verdict={e[3]!r})" for e in map(expected, given + stored))


def test_bloom_cascade_is_exact():
    rng = np.random.default_rng(1)
    keys = rng.integers(-2**63, 2**63 - 1, (5000, 2))
    inside, outside = keys[:800], keys[800:]
    levels, a, b = [urls.Bloom.of(inside, 0.5)], inside, None
    b = outside[levels[0].holds(*outside.T)]
    while len(b):
        levels.append(urls.Bloom.of(b, 0.5, len(levels)))
        a, b = b, a[levels[-1].holds(*a.T)]
    got = urls.Cascade(tuple(levels)).holds(*keys.T)
    assert got[:800].all() and not got[800:].any()


def test_alignment_within_a_band():
    rng = random.Random(3)

    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next(row, x, b)
        return row[-1]

    def _next(row, x, b):
        out = [0]
        for j, y in enumerate(b):
            out.append(row[j] + 1 if x == y else max(out[-1], row[j + 1]))
        return out

    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        assert near_duplicates.aligned(np.array(a), np.array(b), 60) == longest(a, b)


def test_batches_in_parts():
    batch = pa.RecordBatch.from_arrays([pa.array(["abc", None, "", "x" * 50, "de", "f"]), pa.array(range(6))], ["text", "n"])
    for size in (1, 3, 5, 1000):
        parts = list(hashing.in_parts(batch, part_bytes=size))
        assert [n for p in parts for n in p["n"].to_pylist()] == list(range(6))
        assert all(p.num_rows == 1 or sum(len(t or "") for t in p["text"].to_pylist()) <= size for p in parts)
    assert list(hashing.in_parts(batch.slice(0, 0))) == []


def test_connected_components(spark):
    links = [(f"{i:04d}", f"{i + 1:04d}") for i in range(60)] + [("a", "b"), ("c", "b")]
    got = near_duplicates.components(spark.createDataFrame(links, "a string, b string").select(F.col("a").cast("binary").alias("a"), F.col("b").cast("binary").alias("b")))
    roots = {bytes(r["node"]).decode(): bytes(r["root"]).decode() for r in got.collect()}
    assert roots == {f"{i:04d}": "0000" for i in range(61)} | {x: "a" for x in "abc"} and got.count() == 64


def test_pipeline(spark, sf0001):
    """All stages on stored documents: what goes, and what the texts no longer hold."""
    docs, kept = spark.read.parquet(f"{sf0001}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf0001), "test-stage")
        kept.append(docs)
    counts = [d.count() for d in kept]
    assert counts[0] > counts[1] >= counts[2] == counts[3] > 0 and all(k.columns == kept[0].columns for k in kept[:4])
    assert kept[3].where(F.col("text").rlike(r"[a-z0-9.]+@mail[0-9]\.example\.com") | (F.col("n_chars") != F.length("text"))).count() == 0
    assert kept[4].groupBy("doc_id").agg(F.max("repetition").alias("n")).where("n > 2").count() == 0


def test_numbers_are_no_secrets(spark):
    """Numbers, identifiers and keys are made up here."""
    rng = random.Random(8)
    chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = [(i, f"password={''.join(rng.choices(chars, k=24))} call {number(12)} or order_{number(6)} getAccountName and {number(16)} invoice-{number(12)}", "s") for i in range(400)]
    rows += [(1000 + i, "".join(rng.choices(chars, k=24)), "s") for i in range(40)]
    found = {r["doc_id"]: r["n"] for r in secret_scan.find(spark.createDataFrame(rows, SCHEMA)).select("doc_id", (F.size("secrets") - F.size("base")).alias("n")).collect()}
    assert sum(found[i] for i in range(400)) <= 4 and sum(found[1000 + i] for i in range(40)) >= 38


def test_no_rules_allow_every_page(spark):
    pages = spark.createDataFrame([("http://a.example/x",), (None,)], "url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [(r.rule, r.verdict) for r in urls.judge(pages, rules).collect()] == [(None, "allow")] * 2
    assert not urls.cascade(rules.select(F.col("host").alias("key")), rules.select(F.col("host").alias("key"))).holds(np.ones(3), np.ones(3)).any()
