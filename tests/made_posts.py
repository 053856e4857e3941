"""Small tables of made-up posts, and rows as comparable values."""

from __future__ import annotations

import datetime as dt
import decimal

BASE_TIME = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def _post_fields() -> list[str]:
    from furorscope.schema import POSTS

    return POSTS.fieldNames()


def post(id, tweet, username="u", name="U", nlikes=0, fetch_id=0, date=None, **extra) -> dict:
    """One posts row with every column; unspecified columns get plain values."""
    row = {f: None for f in _post_fields()}
    row.update(
        id=id,
        conversation_id=id,
        created_at=0,
        date=date or BASE_TIME + dt.timedelta(seconds=id),
        tweet=tweet,
        language="en",
        hashtags=[],
        cashtags=[],
        user_id=1000 + id,
        user_id_str=str(1000 + id),
        username=username,
        name=name,
        urls=[],
        photos=[],
        retweet=False,
        nlikes=nlikes,
        nreplies=0,
        nretweets=0,
        search="x",
        reply_to=[],
        fetch_id=fetch_id,
        fetched_at=(date or BASE_TIME + dt.timedelta(seconds=id)) + dt.timedelta(seconds=30),
    )
    row.update(extra)
    return row


def posts_frame(spark, rows):
    from furorscope.schema import POSTS

    return spark.createDataFrame([tuple(r[f] for f in POSTS.fieldNames()) for r in rows], POSTS)


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def bag(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
