"""Target sampling, page verdicts and conversation repair against plain Python on built rows."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from contrail.llm.conversation_repair import repair_conversations, transcript_digests
from contrail.llm.target_sampling import draw_like_target, ngram_buckets
from contrail.llm.url_filter import host_reputation, judge_pages

RULES = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow", "net/es/": "block"}


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_ngram_buckets_equal_plain_python():
    texts = ["One two one TWO three", None, "", "x", "É é\x00é 12-12 ÀB", " .. "]
    text, bucket, words = ngram_buckets(pa.array(texts), 3, 997)
    want = Counter()
    for i, t in enumerate(texts):
        w = _words(t)
        want.update((i, zlib.crc32(" ".join(w[k:k + n]).encode()) % 997) for n in (1, 2, 3) for k in range(len(w) - n + 1))
    assert Counter(zip(text.tolist(), bucket.tolist())) == want
    assert words.tolist() == [len(_words(t)) for t in texts]


def test_draw_equals_plain_python(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(f"W{int(rng.paretovariate(0.7)) % 3000}" for _ in range(rng.randrange(60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "long " * 40_000), (303, docs[5][1])]
    target = [(1, " ".join(f"w{k}" for k in range(1, 60))), (2, None)]
    hashed = {i: [zlib.crc32(w.encode()) % 10_000 for w in _words(t)] for i, t in docs}
    s, t = Counter(b for h in hashed.values() for b in h), Counter(zlib.crc32(w.encode()) % 10_000 for _, x in target for w in _words(x))
    n_s, n_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in s}
    want = {}
    for i, h in hashed.items():
        weight = sum(gain[b] for b in h) // len(h) if h else 0
        u = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        want[i] = [len(h), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
    eligible = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(eligible[:len(eligible) // 10], 1):
        want[i][3] = rank
    frame = spark.createDataFrame([(i, x, "other") for i, x in docs], "doc_id long, text string, score string")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in
           draw_like_target(frame, spark.createDataFrame(target, "item_id long, text string")).collect()}
    assert got == want
    assert draw_like_target(frame.where("false"), frame).count() == 0
    assert draw_like_target(frame.where("doc_id = 300"), frame.where("false")).first().asDict() == {
        "doc_id": 300, "n_features": 0, "weight": 0, "score": want[300][2], "rank": None}


@pytest.mark.parametrize("url,host,path,rule", [
    ("http://WWW.Shop.com/en/1?a=/x", "www.shop.com", "/en/1", "www.shop.com/en/"),
    ("https://m.shop.com/en/#top", "m.shop.com", "/en/", "shop.com/en/"),
    ("https://m.shop.com/EN/", "m.shop.com", "/EN/", "com/"),
    ("https://workshop.com/en/2", "workshop.com", "/en/2", "com/"),
    ("https://shop.com", "shop.com", "", None),
    ("https://shop.com?u=http://a.net/es/", "shop.com", "", None),
    ("x://net/es/1", "net", "/es/1", "net/es/"),
    ("shop.com/en/", "", "", None), (None, "", "", None)])
def test_urls_and_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, "kept", "replaced")], "page_id long, url string, html string, rule string")
    row = judge_pages(pages, RULES).first()
    assert (row.html, row.host, row.path, row.rule) == ("kept", host, path, rule)
    assert row.verdict == (RULES[rule] if rule else "allow")


def test_reputation_spreads_from_host_to_domain_to_suffix(spark):
    rows = [(f"h{i}.bad.org", True) for i in range(40)] + [(f"h{i}.good.org", False) for i in range(40)]
    rows += [("mixed.net", i % 2 == 0) for i in range(40)] + [("new.bad.org", None), ("new.good.org", None), ("other.net", None), ("new.info", None)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, blocked boolean")).collect()}
    assert got["new.bad.org"].bound > 0.8 > 0.2 > got["new.good.org"].mean
    assert got["new.info"].bound < got["mixed.net"].bound < 0.5
    assert all(r.bound == 0 for r in host_reputation(spark.createDataFrame([("a.b", None)], "host string, blocked boolean")).collect())


def _cheapest(rows):
    """Dijkstra over (turns done, last role); edits in the key make the first answer the ASCII-least."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        if (i, last) in done:
            continue
        done.add((i, last))
        new = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, new[0], (*out, f"{new}:")))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", i + 1, new[0], (*out, f"{new}:{text}")))
                if role[:1] and role[:1] in after[last]:
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, role[0], (*out, f"{role}:{text}")))


def _faults(rows):
    seen, out = set(), []
    for role, text in rows:
        fault = "blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else \
            "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_equal_a_shortest_path_search(spark):
    # Turns made up for the test, in every wrong order.
    rng = random.Random(9)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    rows, talks = [], {}
    for conv in range(250):
        n = 700 if conv == 0 else rng.randrange(1, 40 if conv % 5 == 0 else 9)
        turns = sorted(rng.sample(range(2 * n), n))
        talks[conv] = [(t, rng.choice(roles), rng.choice(["Yes.", "cut", "", " \n", "No! ", f"Turn {t}?", f"Turn {t}?"])) for t in turns]
        if conv % 7 == 0:
            talks[conv].insert(0, (None, "system", "Be kind."))
        rows += [(conv, t, r or None, x or None, 0) for t, r, x in talks[conv]]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, position int")
    report, repaired = repair_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repaired).collect()}
    got = {r.conv_id: r for r in report.collect()}
    assert got.keys() == talks.keys()
    for conv, talk in talks.items():
        faulty = _faults([(r, x) for _, r, x in talk])
        cost, audit, out = _cheapest(faulty)
        numbers = [t for t, _, _ in talk if t is not None]
        pairs = list(zip([r[:1] for _, r, _ in talk], [r[:1] for _, r, _ in talk[1:]]))
        assert got[conv].asDict() == {
            "conv_id": conv, "gaps": numbers[-1] - numbers[0] + 1 - len(numbers), **{f: sum(x[2] == f for x in faulty) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum("".join(p) not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit}
        assert digests.get(conv) == (hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None)


def test_no_conversations(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 == transcript_digests(repaired).count()
