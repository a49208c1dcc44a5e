"""Archive conversion and host trust on small webs and archives made up for the tests."""

import base64
import gzip
import hashlib
import os
import random

import pytest

from shopwindow.llm import arc_convert, host_trust
from shopwindow.llm.host_trust import Rule


def _arc(version, records):
    names = {1: b"URL IP-address Archive-date Content-type Archive-length",
             2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    about = b"%d 0 made-up\n%b\n" % (version, names)
    out = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n%b\n" % (len(about), about)
    for url, date, body in records:
        out += b"%b 192.0.2.7 %b text/html %b%d\n%b\n" % (url, date, b"200 - - 0 x.arc " if version == 2 else b"", len(body), body)
    return out


def _page(n, body):
    return b"HTTP/1.0 200 OK\r\nX-Id: %d\r\n\r\n%b" % (n, body)


def test_arcs_become_equal_warcs(spark, scratch):
    binary = bytes(range(256)) * 3 + b"\r\n\r\nWARC/1.0\r\n"
    first = [(b"http://a.example/x y", b"20010203040506", _page(1, b"same")), (b"http://b.example/", b"2002", _page(5, b"same")),
             (b"http://c.example/", b"20030101", _page(2, b"")), (b"dns:a.example", b"20010101000000", b"192.0.2.7")]
    second = [(b"http://d.example/", b"20040101000000", _page(3, binary)), (b"http://e.example/", b"20040101000000", _page(4, b"same")),
              (b"http://f.example/", b"20040101000000", _page(6, b""))]
    source, target = os.path.join(scratch, "arc"), os.path.join(scratch, "warc")
    os.makedirs(source)
    with open(os.path.join(source, "one.arc"), "wb") as f:
        f.write(_arc(1, first))
    with gzip.open(os.path.join(source, "two.arc.gz"), "wb") as f:
        f.write(_arc(2, second))
    arc_convert.convert(spark, source, target, "X-Id")
    read = arc_convert.read_warcs(spark, target, "X-Id").collect()
    assert sorted(r.warc_type for r in read) == ["resource"] + ["response"] * 3 + ["revisit"] * 3 + ["warcinfo"] * 2
    got = {r.rank: r for r in read if r.rank}
    sha = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    for n, body, original in [(1, b"same", 5), (4, b"same", 5), (5, b"same", None), (2, b"", 6), (6, b"", None), (3, binary, None)]:
        assert (got[n].payload_bytes, got[n].payload_digest, got[n].refers_to_rank) == (len(body), sha(body), original)
    records = [r for p in os.listdir(target) if p.endswith(".gz") for r in arc_convert.warc_records(open(os.path.join(target, p), "rb").read())]
    assert len({f["warc-record-id"] for f, _ in records}) == len(records) == 9
    kept = next((f, b) for f, b in records if f.get("warc-target-uri") == "http://d.example/")
    assert kept[1] == _page(3, binary) and kept[0]["warc-date"] == "2004-01-01T00:00:00Z" and kept[0]["warc-block-digest"] == "sha1:" + sha(kept[1])
    assert any(f.get("warc-target-uri") == "http://a.example/x y" and f["warc-type"] == "revisit" for f, _ in records)


def test_archives_stay_small_and_odd_records_are_kept(spark, scratch, monkeypatch):
    monkeypatch.setattr(arc_convert, "ARCHIVE_BYTES", 20_000)
    top = 2 ** 63 - 1
    bodies = [b"%d" % i * 500 for i in range(200)]
    pages = [(b"http://a.example/", b"2001", _page(i, b)) for i, b in enumerate(bodies)]
    again = (b"-", b"2001", _page(top, b""))
    source = os.path.join(scratch, "arc")
    for folder, records in ((source, [*pages, again, again]), (source + "-none", [])):
        os.makedirs(folder)
        with open(os.path.join(folder, "one.arc"), "wb") as f:
            f.write(_arc(1, records) if records else b"")
        arc_convert.convert(spark, folder, folder + "-warc", "X-Id")
    read = arc_convert.read_warcs(spark, source + "-warc", "X-Id").where("warc_type <> 'warcinfo'").collect()
    assert sorted(r.rank for r in read) == [*range(200), top, top]
    assert sorted((r.warc_type, r.uri, r.refers_to_rank) for r in read if r.rank == top) == [("response", None, None), ("revisit", None, top)]
    sizes = [len(gzip.open(os.path.join(source + "-warc", p)).read()) for p in os.listdir(source + "-warc") if p.endswith(".gz")]
    assert len(sizes) > 8 and max(sizes) < 5 * 20_000  # with the records' headers
    assert arc_convert.read_warcs(spark, source + "-none-warc").count() == 0


def test_files_of_one_name_give_different_record_ids():
    ids = {arc_convert._as_warc("one.arc", 90, ["http://a.example/", "-", "2001", "text/html"], _page(1, body), None)[0] for body in (b"x", b"y")}
    assert len(ids) == 2


def test_damaged_archives_are_refused():
    good = _arc(1, [(b"http://a.example/", b"2001", b"body")])
    assert len(list(arc_convert.arc_records(good))) == 2 and list(arc_convert.arc_records(b"")) == []
    for bad in (good[:-3], good.replace(b" 4\nbody", b" 3\nbody"), b"junk\n"):
        with pytest.raises(ValueError):
            list(arc_convert.arc_records(bad))


RULES = [Rule("block", "net", "/"), Rule("allow", "good.net", "/en/"), Rule("block", "com", "/de/")]


def test_rules_and_odd_urls(spark):
    cases = [("http://X.Good.net/en/1?q", "x.good.net", "/en/1", "good.net/en/", "allow"), ("http://good.net/de", "good.net", "/de", "net/", "block"),
             ("https://notgood.net/en/", "notgood.net", "/en/", "net/", "block"), ("//a.com/de/", "", "", None, "allow"),
             ("http://a.com?x=/de/", "a.com", "", None, "allow"), ("http://net", "net", "", None, "allow"), (None, "", "", None, "allow"),
             ("a://b.com/de/#x://y", "b.com", "/de/", "com/de/", "block"), ("http://É.COM/A", "É.com", "/A", None, "allow")]
    df = spark.createDataFrame([(i, c[0], None, "x") for i, c in enumerate(cases)] + [(0, cases[0][0], None, "x")],
                               "page_id long, url string, html string, host string")
    got = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_pages(df, RULES, threshold=2).collect()]
    assert sorted(got) == sorted([(i, *c[1:]) for i, c in enumerate(cases)] + [(0, *cases[0][1:])])
    assert host_trust.judge_pages(df.limit(0), RULES).count() == 0


def test_distrust_runs_against_links_and_trust_along_them(spark):
    link = lambda *hosts: "".join(f'<a class=x href="https://{h}/p">' for h in hosts)
    pages = [("bad.net", "/", ""), ("farm.org", "/", link("bad.net", "bad.net", "BAD.net")), ("mixed.org", "/", link("bad.net", "good.net")),
             ("good.net", "/en/", link("friend.org")), ("friend.org", "/", '<a href="/own">'), ("alone.org", "/", "")]
    df = spark.createDataFrame([(i, f"http://{h}{p}", html) for i, (h, p, html) in enumerate(pages)], "page_id long, url string, html string")
    got = {r.host: r for r in host_trust.judge_pages(df, RULES).collect()}
    assert {h: r.verdict for h, r in got.items()} == {"bad.net": "block", "farm.org": "block", "mixed.org": "allow", "good.net": "allow",
                                                     "friend.org": "allow", "alone.org": "allow"}
    assert got["farm.org"].distrust > got["mixed.org"].distrust > got["friend.org"].distrust == 0
    # exact values: mixed.org sent one of the four links to bad.net and the only one to good.net, whose rules speak for themselves
    assert got["mixed.org"].distrust == pytest.approx(0.25 / (0.25 + 1)) and got["friend.org"].trust == pytest.approx(1)


def test_many_pages_without_a_rule_do_not_hide_what_a_host_links_to(spark):
    link = lambda host: f'<a href="http://{host}/">'
    pages = [("bad.net", link("mutual.org")), ("good.net", ""), *[("big.org", link("bad.net"))] * 30, *[("mutual.org", link("bad.net"))] * 30,
             *[("mostly.org", link("good.net"))] * 20, *[("mostly.org", link("bad.net"))] * 2]
    df = spark.createDataFrame([(i, f"http://{h}/en/", html) for i, (h, html) in enumerate(pages)], "page_id long, url string, html string")
    got = {r.host: (r.verdict, r.distrust) for r in host_trust.judge_pages(df, RULES).collect()}
    assert got["big.org"] == got["mutual.org"] == ("block", pytest.approx(1))
    assert got["mostly.org"][0] == "allow" and 0 < got["mostly.org"][1] < 0.5


def _plain_shares(pages, links, damping=0.8, iterations=12):
    """Trust and distrust by sending rank over every link, host by host."""
    hosts = {h for h, *_ in links} | {t for _, t, _ in links} | set(pages)
    size = {h: pages.get(h, (0, 0, 0)) for h in hosts}
    result = {}
    for seed, reverse in ((1, False), (2, True)):
        edges = [(t, s, n) if reverse else (s, t, n) for s, t, n in links]
        total = {h: sum(n for s, _, n in edges if s == h) for h in hosts}
        arrived = []
        for start in (0, seed):
            sent = {}
            for _ in range(iterations):
                into = {h: sum(x for (_, t), x in sent.items() if t == h) for h in hosts}
                free = {h: 1 - (size[h][1] + size[h][2]) / size[h][0] if size[h][0] else 1 for h in hosts}
                sent = {(s, t): n / total[s] * (size[s][start] + damping * free[s] * max(into[s] - sent.get((t, s), 0), 0)) for s, t, n in edges}
            arrived.append({h: damping * sum(x for (_, t), x in sent.items() if t == h) for h in hosts})
        every, seeds = arrived
        for h in pages:
            shares = [seeds[h] / every[h] if every[h] else 0, (seeds[h] + size[h][seed]) / (every[h] + size[h][0])]
            result.setdefault(h, []).append(max(shares))
    return result


def test_trust_equals_sending_rank_link_by_link(spark):
    rng = random.Random(4)
    names = [f"h{i}" for i in range(12)]
    pages = {}
    for h in names[:10]:
        allowed, blocked, other = (rng.choice([0, 0, 1, 4]) for _ in range(3))
        pages[h] = (allowed + blocked + other + 1, allowed, blocked)
    links = [(s, t, rng.randrange(1, 5)) for s in names for t in names if s != t and rng.random() < 0.25]
    hosts = spark.createDataFrame([(h, *p) for h, p in pages.items()], "host string, pages long, allowed long, blocked long")
    got = host_trust.propagate(hosts, spark.createDataFrame(links, "source string, target string, links long")).collect()
    assert {r.host: [r.trust, r.distrust] for r in got} == {h: pytest.approx(v) for h, v in _plain_shares(pages, links).items()}
