"""Archives, embeddings and classifiers on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import embedding_links, quality, toxicity, warc
from ledgerlens.llm.embedding_links import linked, similar_vectors
from ledgerlens.workspace import run_dir


def test_pages_survive_the_archive(spark):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "", None), (4, "http://é", ""), (5, "u", "x" * 999),
             (6, "u", "x" * 999), (7, "u", "WARC/1.1\r\n\r\n" * 100), (9, "u", long)]
    target = run_dir(spark, "test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), target)
    rows = {int(x.record_id.removeprefix("urn:page:")): x for x in warc.read_archives(spark, target).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        data, row = (html or "").encode(), rows[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        expected = ("revisit", "urn:page:9", None) if page in (1, 2) else ("response", None, data)
        assert (row.record_type, row.refers_to, row.payload if row.payload is None else bytes(row.payload)) == expected


def test_response_is_the_last_of_equal_payloads(spark):
    """Made-up pages with few different payloads, of sizes around the least one that is shared."""
    draw = random.Random(5)
    pages = [(i, "u", draw.choice("ab") * draw.choice([0, 999, 1000, 1001])) for i in range(-30, 170)]
    target = run_dir(spark, "test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5), target)
    last = {html: f"urn:page:{i}" for i, _, html in pages}
    expected = {
        (own := f"urn:page:{i}"): None if len(html) < 1000 or last[html] == own else last[html] for i, _, html in pages
    }
    assert {x.record_id: x.refers_to for x in warc.read_archives(spark, target).collect()} == expected
    empty = run_dir(spark, "test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_records_of_other_writers_are_read():
    """A made-up record with an id of another kind, without digest and with its block as payload."""
    block = b"software: crawler\r\n"
    head = (
        "WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"WARC-Record-ID: <urn:uuid:0-1>\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    record = warc.parse_record(head.encode() + block + b"\r\n\r\n")
    assert record == ("urn:uuid:0-1", None, "warcinfo", None, len(block), hashlib.sha1(block).hexdigest(), block)


def test_damaged_records_are_refused():
    data = warc.record(1, "u", hashlib.sha1(b"abc").hexdigest(), 3, None, b"abc", "1970-01-01T00:00:00Z")
    assert warc.parse_record(data)[-1] == b"abc"
    for bad in (data[:-1], data.replace(b"abc", b"abd"), b"X" + data, data.replace(b"WARC-Date", b"WARC-Dote")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)


def test_tree_traversal_finds_all_pairs():
    random_ = np.random.default_rng(1)
    centres = random_.normal(size=(12, 8))
    vectors = centres[random_.integers(0, 12, 300)] + random_.normal(size=(300, 8)) * random_.choice([0.01, 0.3, 1], (300, 1))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for a, b in ((vectors, vectors), (vectors[:100], vectors[100:])):
        assert (linked(a, b, 0.93) == (a @ b.T >= 0.93)).all()


def test_trees_save_comparisons_of_clustered_vectors(monkeypatch):
    random_, compared = np.random.default_rng(2), []
    centres = random_.normal(size=(60, 32))
    vectors = np.repeat(centres, 25, axis=0) + random_.normal(size=(1500, 32)) * 0.1
    vectors = random_.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    expected, plain = vectors @ vectors.T >= 0.93, embedding_links.cosines
    monkeypatch.setattr(embedding_links, "cosines", lambda a, b: (compared.append(len(a) * len(b)), plain(a, b))[1])
    assert (linked(vectors, vectors, 0.93) == expected).all()
    assert sum(compared) < 0.25 * len(vectors) ** 2


def test_links_across_blocks(spark, monkeypatch):
    """Made-up vectors of one label that need many blocks, against a comparison of all pairs."""
    monkeypatch.setattr(embedding_links, "BLOCK", 40)
    random_ = np.random.default_rng(3)
    vectors = random_.normal(size=(60, 6))[random_.integers(0, 60, 300)] + random_.normal(size=(300, 6)) * 0.15
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.93
    least = np.arange(300)
    for _ in range(300):
        least = np.where(links, least, 300).min(axis=1)
    table = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {x.vec_id: (x.n_links, x.component_id) for x in similar_vectors(table).collect()}
    assert found == {i: (links[i].sum() - 1, least[i]) for i in range(300)}


def test_odd_vectors_are_linked_with_nothing(spark):
    rows = [
        (1, [1.0, 0.0], 0), (2, [2.0, 0.1], 0), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], None), (5, None, 0), (6, [], 0),
        (7, [0.0, 0.0], 0), (8, [1.0, None], 0), (9, [float("nan"), 1.0], 0), (10, [float("inf"), 1.0], 0),
        (11, [1.0, 0.0, 0.0], 0), (12, [1.0, 0.2], 0),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in similar_vectors(table).collect()}
    linked_ones = {1: (2, 1, True), 2: (2, 1, False), 12: (2, 1, False)}
    assert found == {i: linked_ones.get(i, (0, i, True)) for i, _, _ in rows}
    assert similar_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("train, score", [
    (quality.train_quality, quality.quality_scores), (toxicity.train_toxicity, toxicity.toxicity_scores),
])
def test_held_out_labels_are_predicted(spark, train, score):
    """Made-up documents whose label follows from a word or from capitals."""
    draw, rows = random.Random(2), []
    for i in range(600):
        words = [f"word{chr(97 + draw.randrange(26))}" for _ in range(draw.randrange(20, 200))]
        if i % 3 == 0:
            words = [x.upper() + "!!" for x in words] + ["nasty"] * 3
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    rows += [(1000, None, None), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train(table, table.where("doc_id < 400").select("doc_id", "label"))
    found = {x.doc_id: x.score for x in score(table, model).collect()}
    assert len(found) == len(rows) and all(0 <= x <= 1 for x in found.values())
    right = [(found[i] >= 0.5) == bool(label) for i, _, label in rows if label is not None and i >= 400]
    assert np.mean(right) > 0.97
    assert score(table.where(F.lit(False)), model).count() == 0


@pytest.mark.parametrize("train, score", [
    (quality.train_quality, quality.quality_scores), (toxicity.train_toxicity, toxicity.toxicity_scores),
])
def test_pairs_tell_what_single_words_do_not(spark, train, score):
    """Made-up documents whose label depends on two words together; each alone is equally common in both labels."""
    draw, rows = random.Random(4), []
    for i in range(3000):
        first, second = draw.random() < 0.5, draw.random() < 0.5
        words = [f"filler{chr(97 + draw.randrange(26))}" for _ in range(20)]
        words += ["grumbo" if first else "plainy", "zelkin" if second else "wurtal"]
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(first == second)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train(table, table.where("doc_id < 2000").select("doc_id", "label"))
    right = (F.col("score") >= 0.5).cast("int") == F.col("label")
    held_out = score(table.where("doc_id >= 2000"), model).join(table, "doc_id")
    assert held_out.agg(F.avg(right.cast("int"))).first()[0] >= 0.9


def test_metadata_and_missing_labels(spark):
    """Made-up documents of equal texts, which only their site tells apart; repeated rows are scored each."""
    rows = [(i, "same words", ("good", "bad", None)[i % 3], int(i % 3 != 1)) for i in range(300)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, site string, label int")
    labels = table.where("doc_id < 200").select("doc_id", "label").distinct()
    model = quality.train_quality(table, labels, ["site"])
    found = quality.quality_scores(table, model, ["site"]).collect()
    assert len(found) == len(rows) and all((x.score >= 0.5) == (x.doc_id % 3 != 1) for x in found)
    for none in (labels.where(F.lit(False)), labels.withColumn("label", F.lit(None).cast("int"))):
        for train, score in (
            (quality.train_quality, quality.quality_scores), (toxicity.train_toxicity, toxicity.toxicity_scores),
        ):
            assert {x.score for x in score(table, train(table, none)).collect()} == {0.5}
