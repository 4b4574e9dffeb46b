"""The feed loader and its audits against a plain-Python reading of the same bytes."""

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cohortlens.operators.feed_audit import duplicate_feed_files, feed_arrival_lag
from cohortlens.sources.tables import read_invoice_feed
from tests.conftest import data_dir


def decode(raw: bytes, encoding: str, line_no: int) -> str:
    text = raw.decode("utf-8", "replace") if encoding == "UTF-8" else raw.decode("latin-1")
    if text.endswith("\r"):
        text = text[:-1]
    if line_no == 1 and text.startswith("\ufeff"):
        text = text[1:]
    return text


def split_fields(text: str):
    """Fields of a line, or None when the quoting is invalid."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j])
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1


def check(text: str):
    fields = split_fields(text)
    if fields is None:
        return "quote", None
    if len(fields) != 8:
        return "field_count", None
    q, p = fields[3], fields[5]
    if q != "" and not (re.fullmatch(r"-?[0-9]+", q) and -(2**31) <= int(q) < 2**31):
        return "quantity", None
    price = None
    if p != "":
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", p):
            return "unit_price", None
        price = Decimal(p).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if abs(price) >= Decimal("100000000"):
            return "unit_price", None
    return None, fields[:3] + [int(q) if q != "" else None, fields[4], price] + fields[6:]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_case(request, spark):
    feed = read_invoice_feed(spark, data_dir(request.param))
    rows = feed.collect()
    loaded, quarantined = [], []
    for r in rows:
        text = decode(bytes(r.line), r.encoding, r.line_no)
        if r.line_no == 1 or text == "":
            continue
        reason, values = check(text)
        if reason:
            quarantined.append((r.file_name, r.line_no, reason, text))
        else:
            loaded.append((r.file_name, r.line_no, *values))
    return feed, rows, loaded, quarantined


def test_duplicate_files_match_plain_reading(feed_case):
    feed, rows, _, _ = feed_case
    files, arrived = defaultdict(dict), {}
    for r in rows:
        files[r.file_name][r.line_no] = decode(bytes(r.line), r.encoding, r.line_no)
        arrived[r.file_name] = r.arrived_at
    groups = defaultdict(list)
    for name, lines in files.items():
        groups[tuple(sorted(lines.items()))].append(name)
    want = set()
    for members in groups.values():
        members.sort(key=lambda n: (arrived[n], n.encode()))
        want |= {(m, members[0], arrived[m]) for m in members[1:]}
    assert {tuple(r) for r in duplicate_feed_files(feed).collect()} == want


def test_arrival_lag_counts_every_file(feed_case):
    feed, rows, loaded, _ = feed_case
    lag = {r.file_name: r for r in feed_arrival_lag(feed).collect()}
    assert set(lag) == {r.file_name for r in rows}
    per_file = Counter(r[0] for r in loaded)
    assert all(lag[f].data_rows == per_file.get(f, 0) for f in lag)
    for r in lag.values():
        if r.last_invoice_ts is not None:
            assert r.lag_minutes == (r.arrived_at - r.last_invoice_ts).total_seconds() // 60
