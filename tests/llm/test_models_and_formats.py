"""Encoding, archives, fingerprints, mixing and the learned scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from samples import ODD_ROWS, documents, words

from revlens.llm import warc
from revlens.llm.fingerprints import fingerprint, likeness
from revlens.llm.lm_scoring import cross_entropy_difference
from revlens.llm.mixing import describe_texts, mix_to_targets
from revlens.llm.piece_encoding import decode_ids, encode_texts, read_model
from revlens.llm.quality_classifier import classify_quality
from revlens.llm.toxicity import Scorer, learn_insults, score_toxicity


def test_ids_equal_the_library_and_decode_to_the_text(spark, odd_docs, no_docs):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    rng = random.Random(6)
    texts = ["".join(rng.choice("  \n▁theing.éü漢\U0001f600\x00") for _ in range(rng.randrange(40))) for _ in range(300)]
    docs = documents(spark, texts).select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))
    rows = decode_ids(encode_texts(docs.withColumn("source_text", F.col("text")))).collect()
    assert len(rows) == len(texts) + len(ODD_ROWS)
    for r in rows:
        assert r.ids == library.encode(r.source_text or "")
        assert r.text == library.decode(r.ids)
    assert encode_texts(no_docs).collect() == []


def test_archives_return_every_page(spark):
    # Made-up pages: repeated payloads, nulls and a repeated id.
    rows = [(i, f"http://example.org/{i}", f"<p>{i % 40} " + "text " * (i % 40)) for i in range(100)]
    rows += [(200, None, None), (201, "x\r\ny", ""), (None, "u", "<p>7 " + "text " * 7), (5, "u", "other")]
    from revlens.session import scratch_path
    path = scratch_path(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    found = warc.read_archives(spark, path).collect()
    assert len(found) == len(rows) and not any(r.problem for r in found)
    by_id = {r.record_id: r for r in found if r.record_id != "urn:page:5"}
    assert by_id["urn:page:47"].record_type == "revisit" and by_id["urn:page:47"].refers_to == "urn:page:7"
    assert by_id["urn:page:47"].payload_bytes == len(rows[7][2]) and by_id["urn:page:7"].payload == rows[7][2].encode()
    assert by_id["urn:page:201"].refers_to == "urn:page:200"
    assert by_id["urn:page:"].record_type == "response"


def test_damaged_records_are_told():
    good = warc.record(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert warc.parse(good)["problem"] is None
    assert warc.parse(good.replace(b"payload", b"paylord"))["problem"] == "the payload does not match its digest"
    assert "Content-Length" in warc.parse(good[:-5] + good[-4:])["problem"]
    assert warc.parse(b"nothing")["problem"]


def test_likeness_estimates_jaccard(spark, odd_docs, no_docs):
    rng = random.Random(7)
    runs = lambda t: {tuple(words(t)[i:i + 5]) for i in range(len(words(t)) - 4)}
    rows = []
    for n in (30, 300, 2000):
        for share in (0.0, 0.1, 0.5, 1.0):
            a = [str(rng.random()) for _ in range(n)]
            b = a[:n - int(n * share)] + [str(rng.random()) for _ in range(int(n * share))]
            x, y = " ".join(a), "  ".join(b)
            rows.append((x, y, len(runs(x) & runs(y)) / len(runs(x) | runs(y))))
    rows += [("", None, 1.0), ("a b", "", 0.0), ("a b", "a  b", 1.0), ("a b", "b c", 0.0)]
    df = spark.createDataFrame(rows, "a string, b string, truth double")
    for r in df.select("truth", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect():
        assert r.near == pytest.approx(r.truth, abs=0.15)
        assert r.truth < 1 or r.near == 1
    assert odd_docs.select(fingerprint(F.col("text"))).count() == len(ODD_ROWS)
    assert no_docs.select(fingerprint(F.col("text"))).collect() == []


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(("the hand was", "with why") if i % 5 else ("für die äöü", "größe")) for _ in range(50)),
             "en" if i % 5 else "de") for i in range(400)]
    docs = describe_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = mix_to_targets(docs, docs, {"de": 1, "en": 1}).collect()
    de, en = (sum(r.n_words * r.rate * r.chances[k] for r in mixed) for k in (0, 1))
    assert de == pytest.approx(en, rel=1e-3) and min(r.rate for r in mixed) >= 0
    odd = describe_texts(odd_docs)
    assert mix_to_targets(odd, odd, {"de": 1, "en": 1}).count() == len(ODD_ROWS)
    none = describe_texts(no_docs)
    assert mix_to_targets(none, none, {"de": 1}).collect() == []


def test_toxicity_learns_words_and_reads_clauses(spark, odd_docs, no_docs):
    # Invented words stand for insults.
    rng = random.Random(9)
    rows = [(" ".join([f"w{rng.randrange(10**6)}" for _ in range(20)] + ["you"] + [f"zorp{'' if i % 8 else 'ling'}"] * (i % 4 == 0)),
             int(i % 4 == 0)) for i in range(400)]
    insults = learn_insults(spark.createDataFrame(rows, "text string, toxic int"))
    assert {w.rstrip("$")[:4] for w in insults} == {"zorp"}
    scorer = Scorer(insults)
    assert scorer.score("You ZORP!") > scorer.score("They said he is not a zorp.") > 0.3 > scorer.score("hello you")
    assert scorer.score("I will kill you") > 0.3 > scorer.score("they kill time")
    assert score_toxicity(odd_docs, insults).count() == len(ODD_ROWS)
    assert learn_insults(no_docs.withColumn("toxic", F.lit(1))) == {}


def test_scores_tell_good_from_bad(spark, odd_docs, no_docs):
    rng = random.Random(10)
    text = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.choice(['an', 'ing', 'or'])}{rng.choice(['s', 'ly', 'ed'])}" for _ in range(80))
    spoil = (lambda t: t.upper() + "!!", lambda t: t.replace(" ", "### "), lambda t: (t[:60] + " ") * 9)
    texts = [spoil[i % 3](text()) if i % 5 == 0 else text() for i in range(300)]
    docs = documents(spark, texts)
    wrong = [r.doc_id for r in classify_quality(docs).collect() if r.kept != (r.doc_id % 5 != 0)]
    assert len(wrong) <= 6
    scores = cross_entropy_difference(docs.withColumn("good", F.col("doc_id") % 5 != 0), "good").collect()
    means = [sum(r.difference for r in scores if (r.doc_id % 5 == 0) == bad) for bad in (True, False)]
    assert means[0] / 60 > means[1] / 240 + 0.5
    for table, many in ((odd_docs, len(ODD_ROWS)), (no_docs, 0)):
        assert classify_quality(table).count() == many
        assert cross_entropy_difference(table.withColumn("good", F.lit(None).cast("boolean")), "good").count() == many


def plain_losses(texts, chosen):
    """Loss per word of each text under a bigram model of the chosen ones, from plain counts."""
    vocabulary = {w for t in texts for w in t}
    alone, contexts, both = Counter(), Counter(), Counter()
    for t in (t for t, c in zip(texts, chosen) if c):
        alone.update(t)
        contexts.update([None, *t][:-1])
        both.update(zip([None, *t], t))
    size = alone.total() + len(vocabulary)
    share = lambda w: 20 * (alone[w] + 1) / size
    return [-sum(math.log((both[v, w] + share(w)) / (contexts[v] + 20)) for v, w in zip([None, *t], t)) / max(1, len(t))
            for t in texts]


def test_losses_rest_on_exact_counts_of_all_words(spark):
    # More words than a fixed vocabulary would hold, most of them rare.
    rng = random.Random(6)
    texts = [[f"w{int(10 ** (6 * rng.random() ** 0.3))}" for _ in range(600)] for _ in range(300)] + [[], ["w1"]]
    assert len({w for t in texts for w in t}) > 60_000
    docs = documents(spark, [" ".join(t) for t in texts]).withColumn("good", F.col("doc_id") % 3 == 0)
    got = sorted(cross_entropy_difference(docs, "good").collect())
    target, background = plain_losses(texts, [i % 3 == 0 for i in range(302)]), plain_losses(texts, [True] * 302)
    assert [r.n_words for r in got] == [len(t) for t in texts]
    assert [r.target_loss for r in got] == pytest.approx(target)
    assert [r.background_loss for r in got] == pytest.approx(background)
