"""Merged exports give the same current reviews however they are split. All reviews are made up."""

from __future__ import annotations

import os
import random

import pytest

import fixtures as fx
from revlens.operators.ingest import load_reviews
from revlens.sources.exports import read_export, write_export
from revlens.sources.raw import REVIEW_COLUMNS, SCHEMAS
from revlens.sources.store import _published, current_reviews, merge_export


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "store")


def _versions():
    rng = random.Random(3)
    rows = [(f"r{rng.randrange(12)}", rng.choice("uv"), rng.choice("bc"), rng.choice([fx.b64("good"), fx.b64("bad"), "Z", None]),
             rng.choice(["1", "2", "10", "x", None])) for _ in range(80)]
    return rows + rows[:5] + [REVIEW_COLUMNS]


def _newest(spark, rows):
    """The plain rule: the largest version of each review, null lowest."""
    lowest = lambda v: (v is not None, v.encode() if isinstance(v, str) else v if v is not None else 0)
    best = {}
    for r in load_reviews(fx.raw_review_rows(spark, rows)).collect():
        key = tuple(map(lowest, (r.reviewed_at, r.text, r.user_id, r.business_id)))
        best[r.review_id] = max(best.get(r.review_id, (key, r)), (key, r), key=lambda x: x[0])
    return {r for _, r in best.values()}


def test_any_split_gives_one_result(spark, tmp_path):
    rows = _versions()
    want = _newest(spark, rows)
    for turn, parts in enumerate((1, 3)):
        random.Random(turn).shuffle(rows)
        path = str(tmp_path / f"store{turn}")
        for k in range(parts):
            merge_export(fx.raw_review_rows(spark, rows[k::parts]), path, buckets=4)
        assert {tuple(r) for r in current_reviews(spark, path).collect()} == {
            (r.review_id, r.user_id, r.business_id, r.text, r.reviewed_at) for r in want}


def test_only_changed_buckets_are_written(spark, folder):
    export = fx.raw_review_rows(spark, _versions())
    assert merge_export(export, folder, buckets=8) > 1
    before = {b.bucket: b.folder for b in _published(spark, folder)}
    assert merge_export(export, folder) == 0
    assert {b.bucket: b.folder for b in _published(spark, folder)} == before
    newer = fx.raw_review_rows(spark, [("r1", "w", "d", fx.b64("newest"), "99")])
    assert merge_export(newer, folder) == 1
    after = {b.bucket: b.folder for b in _published(spark, folder)}
    assert sum(after[k] != before[k] for k in before) == 1
    assert [r.text for r in current_reviews(spark, folder).where("review_id = 'r1'").collect()] == ["newest"]


def test_a_merge_is_unseen_until_it_is_published(spark, folder, monkeypatch):
    merge_export(fx.raw_review_rows(spark, [("r1", "u", "b", fx.b64("old"), "1")]), folder, buckets=2)
    newer = fx.raw_review_rows(spark, [("r1", "u", "b", fx.b64("new"), "2")])
    with monkeypatch.context() as m:
        # The list of buckets is the last thing that a merge writes.
        m.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_export(newer, folder)
    assert [r.text for r in current_reviews(spark, folder).collect()] == ["old"]
    assert merge_export(newer, folder) == 1
    assert [r.text for r in current_reviews(spark, folder).collect()] == ["new"]


def test_no_reviews(spark, folder):
    none = fx.raw_review_rows(spark, [REVIEW_COLUMNS])
    assert merge_export(none, folder, buckets=2) == merge_export(none, folder) == 0
    assert current_reviews(spark, folder).collect() == [] and len(_published(spark, folder)) == 2
    assert merge_export(fx.raw_review_rows(spark, [("r1", "u", "b", None, "1")]), folder) == 1
    assert current_reviews(spark, folder).count() == 1


def test_first_merge_writes_the_export_once(spark, folder):
    merge_export(fx.raw_review_rows(spark, _versions()), folder, buckets=4)
    assert sorted(os.listdir(folder)) == ["merges", "rows"]


@pytest.mark.parametrize("time", ["5", None])
def test_versions_of_equal_time(spark, folder, time):
    merge = lambda text, user, at=time: merge_export(fx.raw_review_rows(spark, [("r1", user, "b", text, at)]), folder, buckets=2)
    # "Z" can't be decoded, so its text is null and lowest.
    assert [merge("Z", "u"), merge(fx.b64("a"), "u"), merge("Z", "w"), merge(fx.b64("a"), "u"), merge(fx.b64("a"), "v")] == [1, 1, 0, 0, 1]
    assert [(r.text, r.user_id) for r in current_reviews(spark, folder).collect()] == [("a", "v")]
    assert [merge(fx.b64("z"), "z", None if time else "1"), merge(fx.b64("b"), "a", "6")] == [0 if time else 1, 1]


def test_exports_keep_every_value(spark, tmp_path):
    odd = [None, "", "\\N", "\\", "\\\\", "\\n", "a\tb", "a,b", '"', '""x', "a\r\nb", "\n", "\r", "\\\n", "\\c", "é \x85", " x "]
    rng = random.Random(1)
    for name, schema in SCHEMAS.items():
        if "line" in schema.fieldNames():
            continue
        rows = [tuple(rng.choice(odd) for _ in schema) for _ in range(200)] + [tuple(schema.fieldNames())]
        write_export(spark.createDataFrame(rows, schema).repartition(3), f"{tmp_path}/{name}", name)
        got = [tuple(r) for r in read_export(spark, f"{tmp_path}/{name}", name).collect()]
        assert sorted(got, key=str) == sorted(rows, key=str)
