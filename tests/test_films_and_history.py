"""Label refresh, movie history, repeated films and revenue estimates on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random

from reelframe.operators import films
from reelframe.operators.history import movie_history
from reelframe.plans import jobs
from reelframe.schema import CELL_COLUMNS, CATALOG_TYPES

LABELS = "id bigint, movie_id bigint, key_name string, key_value string, key_type string, created_at timestamp_ntz"


def test_refreshed_labels(spark, scratch):
    movies = spark.createDataFrame([(1, 8.5, 100, 0), (2, None, 95, 2_000_000), (None, 7.0, 90, 5)],
                                   "movie_id int, vote_average double, runtime int, budget bigint")
    stored = spark.createDataFrame([
        (1, 1, "rating_category", "excellent", "string", None), (2, 1, "rating_category", "excellent", "string", None),
        (3, 1, "runtime_category", "short", "string", None), (4, 2, "rating_category", "good", "string", None),
        (5, 2, "mood", "dark", "string", None), (6, 2, "mood", "dark", "string", None), (7, 9, "mood", "dark", "string", None),
        (8, 9, "rating_category", "good", "string", None), (9, None, "rating_category", "good", "string", None), (10, 5_000_000_000, "mood", None, None, None)], LABELS)
    path = lambda name: os.path.join(scratch, name)
    got = jobs.refresh_labels(movies, stored, path("labels"), path("orphans"))
    rows = got.collect()
    assert {(r.movie_id, r.key_name, r.key_value) for r in rows if r.id > 10} == {
        (1, "runtime_category", "standard"), (2, "runtime_category", "standard"), (2, "budget_category", "low_budget")}
    assert sorted(r.id for r in rows if r.id <= 10) == [1, 5, 6, 9] and len({r.id for r in rows}) == len(rows) == 7
    assert sorted(r.id for r in spark.read.parquet(path("orphans")).collect()) == [7, 8, 10]
    again = jobs.refresh_labels(movies, got, path("labels again"), path("orphans again"))
    assert sorted(map(str, again.collect())) == sorted(map(str, rows)) and spark.read.parquet(path("orphans again")).isEmpty()


def test_history_follows_every_change(spark):
    rng = random.Random(2)
    records = [[(f, n, rng.choice([None, 1, 2, 3]), rng.choice(["a", "b", None])) for f in ("x", "y") for n in range(40)] for _ in range(2)]
    cells = [c if c in ("movie_id", "title") else f"CAST(NULL AS {CATALOG_TYPES[c]}) AS {c}" for c in CELL_COLUMNS]
    frames = [spark.createDataFrame(r, "source_file string, row_no bigint, movie_id int, title string").selectExpr("source_file", "row_no", *cells) for r in records]
    want, last = [], {}
    for file, n, key, title in records[0] + records[1]:
        if key is not None and (key not in last or last[key][1] != title):
            last[key] = (last.get(key, (0,))[0] + 1, title)
            want.append((key, last[key][0], file, n, title))
    for block in (7, 100_000):
        got = movie_history(frames, block).collect()
        assert sorted(map(str, want)) == sorted(str((r.movie_id, r.version, r.source_file, r.record_no, r.title)) for r in got)
        assert {(r.movie_id, r.version) for r in got if r.is_current} == {(k, v) for k, (v, _) in last.items()}


def test_films_stored_more_than_once(spark):
    rows = [(0, 1, "tt1", None, "A", 2000), (1, 2, "tt1", "7", "B", 2001), (2, None, None, "7", "C", None), (3, 4, " ", None, " b ", 2001),
            (4, 5, " ", None, "É", 1999), (5, 6, None, None, "é ", 1999), (6, 7, None, None, "E", 1999), (7, 8, "TT1", None, None, 2000), (8, 9, None, "tt1", "C", None)]
    movies = spark.createDataFrame(rows, "id bigint, movie_id int, imdb_id string, tmdb_id string, title string, release_year int")
    got = {(r.records, tuple(r.movie_ids), tuple(r.imdb_ids)) for r in films.resolve_films(movies).collect()}
    assert got == {(4, (1, 2, 4), (" ", "tt1")), (2, (5, 6), (" ",))}
    assert films.resolve_films(movies.where("id = 0")).isEmpty()


def test_estimates_do_not_see_their_own_revenue(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        budget = int(math.exp(rng.uniform(10, 18)))
        rows.append((i, f"m{i}", budget, int(budget * math.exp(rng.gauss(0.5, 0.3))) if i % 4 else None, 10, 1.0, 6.5, 100, 2000))
    kinds = "movie_id int, title string, budget bigint, revenue bigint, vote_count int, popularity double, vote_average double, runtime int, release_year int"
    estimate = lambda r: {x.movie_id: x.estimated_revenue for x in films.estimate_revenue(spark.createDataFrame(r, kinds)).collect()}
    first = estimate(rows)
    assert len(first) == 600 and sum(abs(math.log(first[r[0]] / r[3])) for r in rows if r[3]) / 450 < 0.4
    rows[1] = (*rows[1][:3], 10 ** 12, *rows[1][4:])
    assert math.isclose(estimate(rows)[1], first[1], rel_tol=1e-6)
    assert estimate([(1, "a", 50, None, None, None, None, None, None), (2, "b", 0, 9, None, None, None, None, None)]).keys() == {1}
