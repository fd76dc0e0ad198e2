"""Searches through the stored pieces find what a scan of all texts finds."""

from __future__ import annotations

import os

import pytest

from reelframe.operators.text_index import add_to_index, possible_rows
from reelframe.plans.reports import contains_any

TEXTS = [(1, "Chain Reaction", None), (2, "Attractions", "ACTION!"), (3, None, "act ion"), (4, "acti ctio tion", "no"), (5, "", ""), (6, "ac", "(a.c)*"),
         (7, "Élan 🎬🎬🎬 vital", "line\nbreak"), (8, None, None), (9, "ad", "venture"), (10, "adventure", "adventure")]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(TEXTS, "id bigint, title string, overview string")


@pytest.fixture(scope="module")
def index(spark, texts, tmp_path_factory):
    path = os.path.join(tmp_path_factory.mktemp("pieces"), "index")
    add_to_index(texts.where("id < 6"), "id", ["title", "overview"], path)
    return add_to_index(texts.where("id > 3"), "id", ["title", "overview"], path)


@pytest.mark.parametrize("terms", [["action"], ["ac"], ["Action", "ADVENTURE"], ["élan"], ["🎬🎬🎬 v"], ["e\nb"], ["a.c)"], ["absent"], [""], ["ad", "action"]])
def test_search_equals_a_scan(texts, index, terms):
    match = contains_any(["title", "overview"], terms)
    found = possible_rows(texts, "id", index, terms)
    assert sorted(found.where(match).collect()) == sorted(texts.where(match).collect())


def test_few_other_rows_are_read(texts, index):
    assert {r.id for r in possible_rows(texts, "id", index, ["action"]).collect()} == {1, 2, 4}
    plan = possible_rows(texts, "id", index, ["action"])._jdf.queryExecution().toString()
    assert "PartitionFilters: [folder" in plan and "PushedFilters: [In(piece" in plan
