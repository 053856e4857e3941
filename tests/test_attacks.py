"""Surges, cascades, the daily brief and lexicon suggestions against plain Python over the collected rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from made_posts import bag, post, posts_frame
from pyspark.sql import functions as F

from furorscope.operators import attacks, selection, tagging, threats
from furorscope.plans import jobs, runs
from furorscope.plans.landing import Landing

START = dt.datetime(2026, 3, 2, 0, 30, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def hour(n: float) -> dt.datetime:
    return START.replace(minute=0) + n * HOUR


def test_an_hour_surges_only_beyond_three_times_the_mean(spark):
    # Made-up counts: term a has 40 threat posts in the day before hour 30, b 41, c too few in its hour.
    rows = []
    for term, before, now in (("a", 40, 6), ("a", 0, 0), ("b", 48, 6), ("c", 0, 4), ("d", 0, 5)):
        rows += [(term, hour(6) if i % 2 else hour(29.99), 2) for i in range(before)] + [(term, hour(30.5), 3)] * now
    rows += [("a", hour(5.99), 2)] * 30 + [("e", hour(24), 1)] * 9 + [("f", hour(25), 1)] * 9
    by_term = spark.createDataFrame(rows, "search string, date timestamp, negativity_factor bigint")
    posts = spark.createDataFrame([(START,)], "date timestamp")
    got = {(r.search, r.hour_start.astimezone(dt.timezone.utc)): tuple(r)[2:] for r in attacks.threat_surges(by_term, posts).collect()}
    late = {k: v for k, v in got.items() if k[1] == hour(30)}
    assert late == {("a", hour(30)): (6, 40, 18), ("d", hour(30)): (5, 0, 15)}
    # The first post's day ends half an hour into hour 24.
    assert ("f", hour(25)) in got and ("e", hour(24)) not in got


def test_cascades_join_posts_through_missing_ones(spark):
    # Made-up posts: 11 and 12 answer post 1, which never landed; 13 reposts 12; 20 stands alone.
    rows = [
        post(11, "x", conversation_id=1),
        post(12, "x", conversation_id=1),
        post(12, "x", conversation_id=1, fetch_id=1),
        post(13, "x", retweet_id=12, user_id=1011),
        post(20, "x"),
        post(30, "x"),
    ]
    hostile = spark.createDataFrame([(13, 4), (12, 1), (20, 2)], "id bigint, negativity_factor bigint")
    got = {r.cascade_id: r for r in attacks.hostile_cascades(posts_frame(spark, rows), hostile).collect()}
    assert {k: (r.posts, r.authors, r.threat_posts, r.total_negativity) for k, r in got.items()} == {11: (3, 2, 2, 5), 20: (1, 1, 1, 2)}
    assert got[11].last_date - got[11].first_date == dt.timedelta(seconds=2)


def test_cascades_of_all_posts_match_a_union_of_sets(spark, data_root):
    base = f"{data_root}/sf0.001"
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    rows = Landing(spark, base).posts().select("id", "conversation_id", "retweet_id").collect()
    for r in rows:
        for other in (r.conversation_id, r.retweet_id):
            if other is not None:
                root[find(r.id)] = find(other)
    members = defaultdict(set)
    for r in rows:
        members[find(r.id)].add(r.id)
    score = {r.id: r.negativity_factor for r in runs.active_threats1(spark, base).collect()}
    want = [
        (min(ids), len(ids), len(ids & set(score)), sum(score.get(i, 0) for i in ids)) for ids in members.values() if ids & set(score)
    ]
    got = runs.hostile_cascades(spark, base).select("cascade_id", "posts", "threat_posts", "total_negativity").collect()
    assert bag(got) == bag(want) and sum(r[2] for r in got) == len(score)


def test_daily_brief_matches_plain_counts(spark, data_root):
    land = Landing(spark, f"{data_root}/sf0.001")
    fact = jobs.all_terms_fact_rows(land.posts(), land.lexicon(), land.stop_words()).cache()
    by_term = threats.score(fact, by=["search"])
    days = defaultdict(list)
    for r in fact.select("date", "search", "id", "user_id", "tweet_analysis", "sentiment").collect():
        days[r.date.date(), r.search].append(r)
    hostile = defaultdict(list)
    for r in by_term.collect():
        hostile[r.date.date(), r.search].append(r)
    want = []
    for (day, term), rows in days.items():
        own, before = hostile[day, term], hostile.get((day - dt.timedelta(days=1), term), [])
        words = Counter(w for w, _ in {(r.tweet_analysis, r.id) for r in rows if r.sentiment in ("anger", "disgust", "fear")})
        want.append(
            (
                day, term, len({r.id for r in rows}), len({r.user_id for r in rows}), len(own), sum(r.negativity_factor for r in own),
                len(own) - len(before), min(own, key=lambda r: (-r.negativity_factor, r.id)).id if own else None,
                min(words, key=lambda w: (-words[w], w)) if words else None,
            )
        )
    assert bag(attacks.daily_brief(fact, by_term).collect()) == bag(want)


def test_the_stored_brief_tags_only_new_fetches(spark, data_root):
    base = f"{data_root}/sf0.001"
    first = bag(runs.daily_threat_brief(spark, base).collect())
    assert first and bag(runs.daily_threat_brief(spark, base).collect()) == first
    plan = runs.daily_threat_brief(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert "tweets_all_terms" in plan and "regexp" not in plan.lower()


def test_suggestions_match_plain_counts(spark, data_root):
    land = Landing(spark, f"{data_root}/sf0.01")
    selected, lists = selection.select_posts(land.posts()), (land.lexicon(), land.stop_words())
    words, emotions = defaultdict(set), defaultdict(set)
    for r in tagging.missing_tokens(selected, *lists).collect():
        words[r.token].add(r.id)
    for r in tagging.enrich(selected, *lists).select("id", "sentiment").collect():
        emotions[r.sentiment].add(r.id)
    total = selected.select("id").distinct().count()
    want = [
        (w, e, len(ids & tagged), len(ids), len(ids & tagged) / len(ids) / (len(tagged) / total))
        for w, ids in words.items() for e, tagged in emotions.items() if len(ids & tagged) >= 25
    ]
    assert want and bag(tagging.lexicon_suggestions(selected, *lists).collect()) == bag(want)
    assert tagging.lexicon_suggestions(selected.where(F.lit(False)), *lists).count() == 0
