"""Feed parsing against a plain-Python line-by-line parser, plus hand-made dirty lines."""

import csv
import datetime
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotaflow import schema as S
from quotaflow.functions.csvtext import trim_blanks
from quotaflow.sources import feeds
from quotaflow.sources.tables import read_feed
from tests.helpers import rows

INT = re.compile(r"[+-]?[0-9]+\Z")


def fields(line):
    line = line[:-1] if line.endswith("\r") else line
    return [] if line == "" else next(csv.reader([line]))


def as_int(s, bits):
    if not INT.match(s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def as_dec(s, marks, precision):
    if not re.fullmatch(rf"[+-]?[0-9]+([{re.escape(marks)}][0-9]{{1,2}})?", s):
        return None
    v = Decimal(s.replace(",", ".")).quantize(Decimal("0.01"))
    return v if abs(v) < Decimal(10) ** (precision - 2) else None


def as_date(s):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s.strip())
    if not m:
        return None
    try:
        return datetime.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def py_usage(line):
    f = fields(line)
    if len(f) not in (6, 7):
        return "field_count", None
    if len(f) == 7:
        f = [f[0], f[1], f[2] + "." + f[3], f[4], f[5], f[6]]
    else:
        f = [f[0], f[1], f[2].replace(",", "."), f[3], f[4], f[5]]
    vals = (as_int(f[0], 64), as_int(f[1], 64), as_dec(f[2], ".", 10), as_int(f[3], 32),
            as_int(f[4], 32))
    if any(v is None for v in vals):
        return "bad_number", None
    return None, vals + (f[5].strip(" \t"),)


def py_customer(line):
    f = fields(line)
    if len(f) != 5:
        return "field_count", None
    cid, tid = as_int(f[0], 64), as_int(f[4], 32)
    if cid is None or tid is None:
        return "bad_number", None
    d = as_date(f[3])
    if d is None:
        return "bad_date", None
    return None, (cid, f[1].strip() or None, f[2].strip() or None, d, tid)


def py_plan(line):
    f = fields(line)
    if len(f) != 6:
        return "field_count", None
    vals = (as_int(f[0], 32), as_dec(f[2], ".,", 8), as_int(f[3], 64), as_int(f[4], 32),
            as_int(f[5], 32))
    if any(v is None for v in vals):
        return "bad_number", None
    return None, (vals[0], f[1].strip()) + vals[1:]


CASES = [("usage_feed", feeds.parse_usage_lines, py_usage, feeds.USAGE_COLUMNS),
         ("customer_feed", feeds.parse_customer_lines, py_customer, feeds.CUSTOMER_COLUMNS),
         ("plan_feed", feeds.parse_plan_lines, py_plan, feeds.PLAN_COLUMNS)]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("feed,parse,reference,columns", CASES, ids=[c[0] for c in CASES])
def test_parse_matches_line_by_line_reference(spark, folders, which, feed, parse, reference,
                                              columns):
    lines = read_feed(spark, folders[which], feed)
    parsed = parse(lines)
    got_rejects = {(r.file_name, r.line_no): r.reason
                   for r in feeds.rejects(parsed).collect()}
    got_ok = sorted(rows(feeds.accepted(parsed, columns).collect()), key=repr)
    exp_rejects, exp_ok = {}, []
    for r in lines.collect():
        if r.line_no == 1:
            continue
        reason, vals = reference(r.line)
        if reason:
            exp_rejects[(r.file_name, r.line_no)] = reason
        else:
            exp_ok.append(rows([(r.file_name, r.line_no) + vals])[0])
    assert got_rejects == exp_rejects
    assert got_ok == sorted(exp_ok, key=repr)


def test_dirty_usage_lines(spark):
    # Made-up usage file lines covering each repair and reject rule.
    lines = ["STAT_ID,CUSTOMER_ID,DATA_USAGE,MINUTE_USAGE,SMS_USAGE,PAYMENT_STATUS",
             "1,1,512,05,30,4,PAID", "2,2,512,30,4,LATE", '3,3,"512,5",30,4,PAID',
             "4,4,512.75,30,4, UNPAID ", "5,5,512,30,4,PAID,", "6,5,1,2,3,4,5,PAID", "",
             "7,5,512,30,4", "x,5,512,30,4,PAID", "8,6,512,30,4,", "9,7,512,05,30,PAID",
             "10,8,-1,50,30,4,PAID", "11,9,1,30,4,paid", "12,9,nan,30,4,PAID",
             "13,9,123456789.00,30,4,PAID", "14,9,1.505,3,4,PAID\r"]
    feed = spark.createDataFrame(
        [("u.csv", i + 1, line, datetime.datetime(2025, 10, 1)) for i, line in enumerate(lines)],
        S.FEED_SCHEMA)
    parsed = feeds.parse_usage_lines(feed)
    rejects = {r.line_no: r.reason for r in feeds.rejects(parsed).collect()}
    assert rejects == {6: "bad_number", 7: "field_count", 8: "field_count", 9: "field_count",
                       10: "bad_number", 15: "bad_number", 16: "bad_number", 17: "bad_number"}
    ok = {r.line_no: (r.data_usage, r.minute_usage, r.sms_usage, r.payment_status)
          for r in feeds.accepted(parsed, feeds.USAGE_COLUMNS).collect()}
    D = Decimal
    assert ok == {2: (D("512.05"), 30, 4, "PAID"), 3: (D("512.00"), 30, 4, "LATE"),
                  4: (D("512.50"), 30, 4, "PAID"), 5: (D("512.75"), 30, 4, "UNPAID"),
                  11: (D("512.00"), 30, 4, ""), 12: (D("512.00"), 5, 30, "PAID"),
                  13: (D("-1.50"), 30, 4, "PAID"), 14: (D("1.00"), 30, 4, "paid")}
    summary = feeds.ingest_summary(parsed, sample=3).first()
    assert (summary.accepted_count, summary.rejected_count, summary.more_rejects) == (8, 8, 5)
    assert [r.line_no for r in summary.first_rejects] == [6, 7, 8]


def test_summaries_and_audit_add_up(spark, folders):
    lines = read_feed(spark, folders["odd"], "usage_feed")
    s = feeds.ingest_summary(feeds.parse_usage_lines(lines)).first()
    data_lines = lines.where("line_no > 1").count()
    assert s.accepted_count + s.rejected_count == data_lines
    assert len(s.first_rejects) == min(10, s.rejected_count)
    assert s.more_rejects == max(s.rejected_count - 10, 0)
    audit = feeds.usage_feed_file_audit(lines).collect()
    assert sum(r.data_lines for r in audit) == data_lines
    assert all(r.accepted_count + r.rejected_count == r.data_lines for r in audit)


def test_resends_against_python_grouping(spark, folders):
    lines = read_feed(spark, folders["odd"], "usage_feed")
    by_stat = {}
    for r in lines.collect():
        if r.line_no == 1:
            continue
        reason, vals = py_usage(r.line)
        if reason is None:
            by_stat.setdefault(vals[0], []).append(((r.received_at, r.file_name, r.line_no),
                                                    vals[1:]))
    expected = {}
    for stat, copies in by_stat.items():
        if len(copies) >= 2:
            copies.sort()
            expected[stat] = (len(copies), copies[0][0][1], copies[0][0][2], copies[-1][0][1],
                              copies[-1][0][2], len({c[1] for c in copies}) > 1)
    got = {r.stat_id: (r.copies, r.first_file, r.first_line, r.last_file, r.last_line,
                       r.conflicting)
           for r in feeds.usage_feed_resends(lines).collect()}
    assert got == expected


def test_hard_quoting(spark):
    """Long and unterminated quoted fields and doubled carriage returns, all made up."""
    from quotaflow.sources import feeds
    long = "x" * 200_000
    lines = [f'7,"{long}",X,01/02/2025,3', '7,"' + '""' * 30_000 + '",X,01/02/2025,3',
             '7,"A""B,X,01/02/2025,3', '7,A,X,01/02/2025,3\r\r', '7,A,X,01/02/2025,3\r', ',"A",X,01/02/2025,3']
    df = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(lines)],
                               "file_name string, line_no bigint, line string"
                               ).selectExpr("*", "timestamp'2025-01-01' AS received_at")
    rows = feeds.parse_customer_lines(df).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None, None, "field_count", "bad_number", None, "bad_number"]
    assert rows[0].name == long and rows[1].name == '"' * 30_000


def test_record_history_names_what_changed(spark):
    """Made-up deliveries of one record: resent, changed twice, changed back, and one line that is broken."""
    day = [datetime.datetime(2025, 9, d) for d in range(1, 5)]
    lines = [("b.csv", 2, "7,1,512.5,1,1,paid", day[0]), ("a.csv", 9, "7,1,512.50,1,1,paid", day[1]),
             ("a.csv", 10, "7,1,512.50,2,1,PAID", day[1]), ("b.csv", 3, "7,1,x,2,1,PAID", day[2]),
             ("c.csv", 2, "7,2,512.50,1,1,PAID", day[2]), ("c.csv", 2, "8,2,1,1,1,PAID", day[3])]
    found = feeds.usage_record_history(spark.createDataFrame(lines, S.FEED_SCHEMA)).collect()
    assert sorted((r.stat_id, r.version, r.file_name, r.line_no, r.changed_fields) for r in found) == [
        (7, 1, "b.csv", 2, []), (7, 2, "a.csv", 9, []), (7, 3, "a.csv", 10, ["minute_usage", "payment_status"]),
        (7, 4, "c.csv", 2, ["customer_id", "minute_usage"]), (8, 1, "c.csv", 2, [])]


def test_lines_are_typed_once_whatever_is_filtered(spark, folders):
    lines = read_feed(spark, folders["small"], "usage_feed")
    for found in (feeds.accepted(feeds.parse_usage_lines(lines), feeds.USAGE_COLUMNS),
                  feeds.rejects(feeds.parse_usage_lines(lines))):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract(") == 5   # the numbers of a line


def test_only_surrounding_spaces_and_tabs_are_trimmed(spark):
    texts = ["PAID", " PAID", "\tPAID \t", "PA ID", "PA\tID ", "", " \t", "\u00a0PAID", None]
    trimmed = spark.createDataFrame([(t,) for t in texts], "text string").select(trim_blanks(F.col("text"))).collect()
    assert [r[0] for r in trimmed] == [t and t.strip(" \t") for t in texts]
