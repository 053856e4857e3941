"""Causes of surges, influence, copied texts and retagging against plain Python over the collected rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
from made_posts import bag, post, posts_frame

from furorscope.operators import attacks, influence, selection, tagging
from furorscope.plans import jobs, retag, runs, tables
from furorscope.plans.landing import Landing

HOUR = dt.timedelta(hours=1)


def influence_of(accounts: set, links: set) -> dict[int, float]:
    """The exact solution as a system of equations."""
    at = {a: i for i, a in enumerate(sorted(accounts))}
    n, out = len(at), Counter(a for a, _ in links)
    flow = np.zeros((n, n))
    for a, b in links:
        flow[at[b], at[a]] = 1 / out[a]
    for a in accounts - set(out):
        flow[:, at[a]] = 1 / n
    return dict(zip(sorted(accounts), np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n)), strict=True))


def test_influence_solves_its_equations(spark, data_root):
    rings = {(1, 2), (2, 1), (3, 1), (4, 1), (5, 6), (6, 5), (6, 7)}
    posts = Landing(spark, f"{data_root}/sf0.01").posts()
    landed = {(r.a, r.b) for r in influence.repost_links(posts).collect()}
    for accounts, links in ((set(range(1, 10)), rings), ({r[0] for r in posts.select("user_id").distinct().collect()} - {None}, landed), ({1, 2}, set())):
        frame = spark.createDataFrame([(a,) for a in accounts], "user_id bigint")
        got = {r.user_id: r.influence for r in influence.influence(frame, spark.createDataFrame(list(links), "a bigint, b bigint")).collect()}
        want = influence_of(accounts, links)
        assert got.keys() == want.keys() and all(abs(got[a] / want[a] - 1) < 1e-4 for a in want)


def test_links_count_once_and_need_a_landed_post(spark):
    # Made-up posts: 2 and 3 repost 1, once each and again; 4 reposts a missing one; 5 its own.
    rows = [post(1, "x"), post(2, "x", retweet_id=1), post(2, "x", retweet_id=1, fetch_id=1), post(12, "x", retweet_id=1, user_id=1002)]
    rows += [post(3, "x", retweet_id=1), post(4, "x", retweet_id=99), post(5, "x"), post(15, "x", retweet_id=5, user_id=1005)]
    hostile = spark.createDataFrame([(1001, 2, 5), (1004, 1, 1)], "user_id bigint, threat_posts bigint, total_negativity bigint")
    got = {r.user_id: r for r in influence.attack_leaders(posts_frame(spark, rows), hostile).collect()}
    assert {k: (r.reposters, r.threat_posts, r.total_negativity) for k, r in got.items()} == {1001: (2, 2, 5), 1004: (0, 1, 1)}
    assert got[1001].influence > got[1004].influence


def campaigns_of(rows: list, words: dict[int, set], threats: set) -> list[tuple]:
    """All pairs compared, for rows of the first fetch of each post."""
    ids = sorted(i for i in words if len(words[i]) >= 5)
    root = {i: i for i in ids}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if 5 * len(words[a] & words[b]) >= 4 * len(words[a] | words[b]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    groups = defaultdict(list)
    for r in rows:
        if r.id in root:
            groups[find(r.id)].append(r)
    found = []
    for k, own in groups.items():
        authors, hostile, dates = {r.user_id for r in own} - {None}, {r.id for r in own} & threats, [r.date for r in own]
        if len(authors) >= 2 and hostile:
            found.append((k, len(own), sum(r.retweet is not True for r in own), len(authors), len(hostile), min(dates), max(dates)))
    return found


def test_campaigns_match_a_comparison_of_all_pairs(spark, data_root):
    land = Landing(spark, f"{data_root}/sf0.001")
    first = selection.first_landing(land.posts())
    words = defaultdict(set)
    for r in tagging.tokenize(first, land.stop_words()).collect():
        words[r.id].add(r.token)
    hostile = {r.id for r in runs.active_threats1(spark, f"{data_root}/sf0.001").collect()}
    want = campaigns_of(first.select("id", "user_id", "date", "retweet").collect(), words, hostile)
    assert want and bag(runs.copied_attacks(spark, f"{data_root}/sf0.001").collect()) == bag(want)


def test_causes_of_surges_match_plain_counts(spark):
    # Made-up counts: two terms whose hour 30 surges, with words drawn by frequency.
    draw, start = np.random.default_rng(5), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    posts = [(term, 100 * n + i, start + h * HOUR) for n, (term, h, size) in enumerate((("a", 30, 9), ("a", 6, 4), ("a", 29, 5), ("a", 5, 9), ("b", 30, 6))) for i in range(size)]
    said = {(t, i): {f"w{x}" for x in draw.geometric(0.15, 8)} for t, i, _ in posts}
    surges = [("a", start + 30 * HOUR, 9, 9, 1), ("b", start + 30 * HOUR, 6, 0, 1)]
    want = []
    for term, hour, now, before, _ in surges:
        new = Counter(w for t, i, d in posts if t == term and d == hour for w in said[t, i])
        old = Counter(w for t, i, d in posts if t == term and hour - 24 * HOUR <= d < hour for w in said[t, i])
        excess = {w: n - Fraction(old[w] * now, before or 1) for w, n in new.items() if n >= 2}
        best = sorted((-x, w) for w, x in excess.items() if x > 0)[:10]
        want += [(term, hour, k + 1, w, new[w], old[w], float(-x)) for k, (x, w) in enumerate(best)]
    got = attacks.surge_causes(
        spark.createDataFrame(surges, "search string, hour_start timestamp, threat_posts bigint, day_before bigint, total_negativity bigint"),
        spark.createDataFrame(posts, "search string, id bigint, date timestamp"),
        spark.createDataFrame([(t, i, w) for (t, i), own in said.items() for w in own for _ in range(2)], "search string, id bigint, token string"),
    )
    assert want and bag(got.collect()) == bag(want)


def test_causes_of_surges_count_odd_posts_once(spark, scratch):
    # Made-up posts: six hostile ones in an hour, each fetched twice and once more as a copy; others lack text or names.
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [post(1, "x", date=start)]
    for fetch in (1, 2, 2):
        rows += [post(i, "x awful outage", date=start + 30 * HOUR, fetch_id=fetch) for i in range(10, 16)]
    rows += [post(16, None, date=start + 30 * HOUR), post(17, "x awful", username=None, name=None, date=start + 30 * HOUR)]
    rows += [post(18, "x awful", search=None, date=start + 30 * HOUR), post(19, "x awful", username=None, date=start + 20 * HOUR)]
    posts_frame(spark, rows).write.parquet(f"{scratch}/posts.parquet")
    spark.createDataFrame([("awful", "fear"), ("awful", "anger")], "word string, sentiment string").write.parquet(f"{scratch}/lexicon.parquet")
    spark.createDataFrame([("the", "made up")], "word string, source string").write.parquet(f"{scratch}/stop_words.parquet")
    got = [tuple(r)[2:] for r in runs.surge_causes(spark, scratch).orderBy("word_rank").collect()]
    assert got == [(1, "outage", 6, 0, 6.0)]


def test_a_retagged_table_equals_one_made_with_the_new_lexicon(spark, data_root, scratch):
    land = Landing(spark, f"{data_root}/sf0.001")
    posts, old, stop = land.posts(), land.lexicon(), land.stop_words()
    new = old.where("word > 'd' or sentiment = 'positive'").unionAll(old.selectExpr("concat(word, 's')", "sentiment")).distinct()
    table = tables.store_table(spark, scratch)
    before = bag(jobs.ingest(table, jobs.fact_rows(posts, old, stop), posts.select("fetch_id")).collect())
    selected = selection.select_posts(posts)
    log = retag.retag(table, selected, old, new, stop).collect()
    after = bag(table.read().collect())
    assert after == bag(jobs.fact_rows(posts, new, stop).collect()) != before
    assert {r.change for r in log} == {"added", "removed"}
    assert len(after) - len(before) == sum(r.n if r.change == "added" else -r.n for r in log)
    assert spark.table("active_threats1").count() == len({r.id for r in table.read().where("sentiment in ('anger', 'disgust', 'fear')").collect()})
    assert retag.retag(table, selected, old, new, stop).collect() == [] and bag(table.read().collect()) == after
