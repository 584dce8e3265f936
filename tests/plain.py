"""Plain-Python versions of the jobs, written straight from their rules.

They run row by row over pandas frames and serve as independent answers for
the Spark jobs on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$")
INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")
REQUIRED = ["created", "created_utc", "title", "selftext", "over_18", "upvote_ratio", "score",
            "url", "author", "wls", "subreddit", "subreddit_type", "subreddit_subscribers"]
MESSAGE = ["TS", "TS_UTC", "TITLE", "TEXT", "NSFW", "VOTE_RATIO", "SCORE", "URL", "USER_NAME",
           "WLS", "SUBREDDIT", "SUBREDDIT_TYPE", "SUBREDDIT_SUBSCRIBER_COUNT"]
MISSING = object()


def is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def to_double(x):
    if is_number(x):
        return float(x)
    if isinstance(x, str) and DECIMAL.match(x):
        return float(x.strip())
    return None


def to_bigint(x):
    if is_number(x):
        if isinstance(x, float) and (math.isinf(x) or x != math.floor(x)):
            return None
        v = int(x)
    elif isinstance(x, str) and INTEGER.match(x):
        v = int(x.strip())
    else:
        return None
    return v if -2**63 <= v < 2**63 else None


def to_string(x):
    return x if isinstance(x, str) else None


def to_bool(x):
    return x if isinstance(x, bool) else None


def clean(s):
    if not isinstance(s, str):
        return None
    return s.replace("\n", " ").replace("/r", "")


def load(body):
    try:
        return json.loads(body), True
    except (TypeError, ValueError):
        return None, False


def children(body):
    if body is None:
        return None
    doc, ok = load(body)
    if not ok or not isinstance(doc, dict) or not isinstance(doc.get("data"), dict):
        return None
    ch = doc["data"].get("children")
    return ch if isinstance(ch, list) else None


def guard_reason(body):
    if body is None:
        return "no_response"
    doc, ok = load(body)
    if not ok:
        return "not_json"
    if doc is None:
        return "null_body"
    ch = children(body)
    if ch is None:
        return "no_children"
    for c in ch:
        if not isinstance(c, dict) or not isinstance(c.get("data"), dict):
            return "bad_child"
        d = c["data"]
        if any(k not in d for k in REQUIRED):
            return "bad_child"
        if not isinstance(d["title"], str) or not isinstance(d["selftext"], str):
            return "bad_child"
        if to_double(d["score"]) is None or to_double(d["upvote_ratio"]) is None:
            return "bad_child"
    return None


def project(d):
    return {
        "TS": to_double(d.get("created")), "TS_UTC": to_double(d.get("created_utc")),
        "TITLE": clean(d.get("title")), "TEXT": clean(d.get("selftext")),
        "NSFW": to_bool(d.get("over_18")), "VOTE_RATIO": to_double(d.get("upvote_ratio")),
        "SCORE": to_double(d.get("score")), "URL": to_string(d.get("url")),
        "USER_NAME": to_string(d.get("author")), "WLS": to_bigint(d.get("wls")),
        "SUBREDDIT": to_string(d.get("subreddit")),
        "SUBREDDIT_TYPE": to_string(d.get("subreddit_type")),
        "SUBREDDIT_SUBSCRIBER_COUNT": to_bigint(d.get("subreddit_subscribers")),
    }


def split_items(names):
    if names is None:
        return []
    return names.split(",")


def keyword_items(runs):
    out = []
    for r in runs.itertuples():
        names = r.conf_names if r.conf_names is not None else r.default_names
        for i, k in enumerate(split_items(names)):
            out.append((r.run_id, i, k, r.dag_id))
    return out


def belonging(listings, runs):
    items = {(run, k) for run, _, k, dag in keyword_items(runs) if dag == "post_search"}
    return [r for r in listings.itertuples() if (r.run_id, r.keyword) in items]


def ingest_records(listings, runs):
    """(listing_id, pos) -> (topic, message dict) for every published record."""
    out = {}
    for r in belonging(listings, runs):
        if guard_reason(r.body) is None:
            for i, c in enumerate(children(r.body)):
                out[(r.listing_id, i)] = (r.keyword, project(c["data"]))
    return out


def decode_value(value):
    if value is None:
        return None, "null_value"
    doc, ok = load(value)
    if not ok:
        return None, "not_json"
    if not isinstance(doc, dict):
        return None, "not_object"
    row = {}
    for k in MESSAGE:
        x = doc.get(k)
        if k in ("TS", "TS_UTC", "VOTE_RATIO", "SCORE"):
            row[k] = to_double(x)
        elif k in ("WLS", "SUBREDDIT_SUBSCRIBER_COUNT"):
            row[k] = to_bigint(x)
        elif k == "NSFW":
            row[k] = to_bool(x)
        else:
            row[k] = to_string(x)
    return row, None


LOAD_TIME = re.compile(
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(?:[.][0-9]+)?)?"
    r"(Z|([+-])([0-9]{2}):([0-9]{2}))?$")


def day_of(text):
    if text is None:
        return None
    m = LOAD_TIME.match(text.strip())
    if not m:
        return None
    try:
        t = dt.datetime.strptime(f"{m.group(1)} {m.group(2) or '00:00'}{m.group(3) or ':00'}",
                                 "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if m.group(5):
        h, mi = int(m.group(6)), int(m.group(7))
        if h > 23 or mi > 59:
            return None
        sign = -1 if m.group(5) == "-" else 1
        t = t - sign * dt.timedelta(hours=h, minutes=mi)
    return t.strftime("%Y-%m-%d")


TERM = re.compile(r"[^\W_]+")


def terms_of(text):
    return [t.lower() for t in TERM.findall(text or "")]
